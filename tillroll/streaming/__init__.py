"""Structured Streaming jobs over the invoice-line message feed."""
