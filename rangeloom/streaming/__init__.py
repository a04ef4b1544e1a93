"""Structured Streaming jobs: request serving, continuous generation and running counts."""
