"""Structured Streaming jobs: incremental catalogue refresh and running reply figures."""
