"""Sentiment reports per entity."""
