"""Sentiment scoring and reporting for social posts about brands, on Apache Spark."""
