"""starmart: a Spark-native review-and-weather warehouse.

Raw business-review feeds and two daily weather series are staged, cleaned,
typed, keyed and joined into a star-schema fact table (``dm_review``), with
analytics, data-quality checks, incremental merges and streaming jobs on top.
Everything runs as DataFrame plans; the caller passes the SparkSession, the
paths and any database connection.
"""

__version__ = "0.1.0"
