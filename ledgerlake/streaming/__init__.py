"""Structured Streaming versions of the incremental loads.

Each stream reads a feed folder as appended files, reuses the batch cleaning
of the warehouse builders (stateless transformations work on streams as they
are), and writes with a checkpoint so a stopped query resumes without loss or
duplicates. Queries run with ``availableNow``: they process everything that
has arrived, in micro-batches, and stop; schedule them to run again later.
"""
