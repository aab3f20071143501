"""ledgerlake: customer analytics for a retail bank, built on Spark.

The library turns CRM and core-banking extracts into a dimensional warehouse,
combines balances, tenure, transactions and interactions into one customer
record, and uses it for churn and credit scoring, segmentation, correlation
analysis, instrument recommendations and PageRank over contact links.

Layout:
  sources    feed schemas, the `;` extract dialect, lake tables, search-index export
  functions  column expressions shared by the builders (date keys, tokens, ages)
  operators  reusable DataFrame operators (cleaning, snapshots, global ordering,
             correlation, PageRank, merges)
  plans      warehouse, customer, report, model and graph builders over DataFrames
  streaming  Structured Streaming versions of the incremental loads
  jobs       entry points of the form job(spark, feeds_root) -> DataFrame
"""

__version__ = "0.1.1"
