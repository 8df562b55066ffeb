"""Structured Streaming jobs over complaint exports arriving as files."""
