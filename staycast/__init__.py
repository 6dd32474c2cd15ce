"""Subscriber retention analytics on Apache Spark: features, models, scoring and monitoring."""

__version__ = "0.1.0"
