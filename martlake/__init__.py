"""martlake: a retail sales pipeline on Spark.

Sales feeds from five kinds of database are normalised, merged, typed and
landed as Parquet next to ten dimension tables; DataFrame transforms then
derive a sales fact, an income and expense ledger and the reports built on
them, and publish them to a serving store.
"""
