"""Scoring with a pluggable language model: batching, throttling, retries and answer caching."""
