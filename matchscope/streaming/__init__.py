"""Structured Streaming jobs: arriving events, frames and match versions."""
