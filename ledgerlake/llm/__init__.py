"""Preparing web text for language-model training.

Each module is one operator over a table of documents or web pages:

  quality          rule-ensemble quality scores
  toxicity         pattern-grammar toxicity scores
  language         language identification by compression
  similarity       groups of near-identical documents
  fingerprints     mergeable threshold sketches
  decontamination  documents that hold benchmark passages
  pseudonyms       personal data replaced within its own format
  mixing           source mixtures with exact word targets
  urlrules         allow and block rules for page addresses
  captures         web archives written and read back as captures
  copies           exact copies of whole texts
  whitening        whitened principal components of embeddings
  collocations     phrases whose words belong together

``jobs`` holds the entry points ``job(spark, root) -> DataFrame``.
"""
