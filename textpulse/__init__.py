"""textpulse: DataFrame operators for monitoring events in large collections of short posts.

Every operator takes and returns Spark DataFrames (or Columns) and runs on the cluster;
the driver only ever sees model-sized or lookup-sized data.

Sub-packages:
  sources    readers for the corpus, the fetched posts, profiles and labels; canonical rows
  functions  per-row text expressions built from Spark column functions
  operators  relational operators (features, timelines, graphs, statistics, metrics, ...)
  plans      whole jobs: read tables, run operators, write result tables
  streaming  Structured Streaming forms of the intensity count and the label upsert
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
