"""Structured Streaming jobs over the shop's change and order feeds."""
