"""shelfcast: daily demand panel cleaning, stock-out recovery and seven-day sales forecasting on Spark.

Layers:
  sources/    readers and writers of the panel, landed sales files, weather answers, model registry
  functions/  column expressions shared by the jobs (clipping, seasons, date parsing, rounding)
  operators/  DataFrame -> DataFrame building blocks (cleaning, recovery, features, evaluation)
  plans/      named jobs taking (spark, base_dir) that read the tables and return a result DataFrame
  streaming/  Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"
