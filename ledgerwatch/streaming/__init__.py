"""Structured Streaming jobs: detection, landing, bronze copies and the lake."""
