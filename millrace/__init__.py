"""millrace: batch text ingest, keyed aggregation, user map/reduce and table upkeep on Spark DataFrames.

Every operator is a plain function that takes and returns DataFrames (or Columns), so Catalyst
plans the whole job: filters and projections reach the Parquet scan, aggregations combine
map-side before the shuffle, and only user-supplied functions run Python on executors.
"""

__version__ = "0.1.0"
