"""Jobs that load stored tables and keep them up to date."""
