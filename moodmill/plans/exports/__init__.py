"""Exports of posts and records as JSON Lines shards."""
