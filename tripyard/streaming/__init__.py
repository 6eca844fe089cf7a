"""Structured Streaming jobs: staging kept current per micro-batch, and landing monitors."""
