"""Scoring jobs: select posts, run model inference and publish the results as JSON Lines."""
