"""Jobs that prepare model calls and analyse the call log for replies, retries, throttling and outages."""
