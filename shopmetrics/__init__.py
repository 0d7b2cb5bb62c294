"""App-activity and shop analytics on Spark.

The package turns raw app logs into daily-active-device facts and dashboard
metrics, keeps a searchable movie collection current from a change feed, and
breaks shop sales down by buyer and product attributes.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs on a laptop and on a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
