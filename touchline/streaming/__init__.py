"""Structured Streaming jobs: feeds read as file streams, applied snapshot by snapshot."""
