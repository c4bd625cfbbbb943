"""Sketch- and sample-based estimates for metrics that are too expensive to compute exactly."""
