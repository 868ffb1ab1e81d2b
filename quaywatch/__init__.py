"""Port congestion analytics on Spark: derives visits, hourly scores and alerts from vessel movement events."""

__version__ = "0.1.0"
