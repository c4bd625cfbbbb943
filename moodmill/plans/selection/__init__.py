"""Jobs that select data for scoring and audit the selection: records, reporting periods and entity patterns."""
