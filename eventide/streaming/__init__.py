"""Structured Streaming forms of the jobs: watermarked window rankings, hourly series and
per-key sequence patterns, with exactly-once output that survives stops and restarts."""
