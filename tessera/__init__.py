"""tessera: social-graph, review, news-stream and ratings analytics on Spark.

Every operator is a plain function from DataFrames to DataFrames built on
Spark SQL expressions, MLlib pipelines or Structured Streaming.  Jobs in
``tessera.plans`` read the Parquet tables of a data folder and compose the
operators; nothing here collects table-sized data on the driver.
"""

__version__ = "0.1.0"
