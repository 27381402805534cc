"""tidemark: clickstream and transaction analytics on Apache Spark.

Batch jobs and Structured Streaming jobs over the raw feeds of an e-commerce
site: trending items and URLs over sliding windows, page views and unique
visitors, marketing and ad-click counts, and detectors for click floods,
repeated login failures and orders that are not paid in time.

Every operator is a function from DataFrame to DataFrame built from Spark's
own DataFrame and SQL operators, so Catalyst plans it and the work is
partitioned and shuffled by Spark.
"""

__version__ = "0.1.0"
