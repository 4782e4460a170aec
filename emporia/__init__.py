"""emporia: an online-shop streaming warehouse on Apache Spark.

Click logs and database change records become clean facts and dimensions,
joined order tables, ten-second statistics and dashboard reports. Every
operator is a DataFrame function; the stream jobs reuse the batch operators.
"""

__version__ = "0.1.0"
