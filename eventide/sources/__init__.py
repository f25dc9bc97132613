"""Readers and parsers for the raw inputs: text lines, behaviour CSV, access logs, topic records."""
