"""Structured Streaming jobs: landing, live candles and the live ticker."""
