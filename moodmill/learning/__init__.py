"""Models trained on human labels, logged model responses and post text."""
