"""storeledger: a web-shop data warehouse built on Spark DataFrames.

Raw web-shop extracts (customers, products, shops, orders and order lines) and
staged CSV files are cleaned into a star schema of dimensions and facts, kept
current by high-water-mark upserts, and reported through revenue and retention
marts, profiling queries and source data checks.

Subpackages:
    functions  column expressions (keys, rounding, event classes, calendar)
    sources    raw-table and staged-CSV readers, schema inference, table store
    operators  reusable relational building blocks (latest row, upsert, history)
    plans      the warehouse models, marts, analyses and checks
    streaming  Structured Streaming versions of loads and marts
"""

__version__ = "0.1.0"
