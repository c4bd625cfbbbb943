"""Structured Streaming jobs that update results incrementally as scrapes and call logs arrive."""
