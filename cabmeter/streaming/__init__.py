"""Structured Streaming forms of cleaning, labelling and the running counts."""
