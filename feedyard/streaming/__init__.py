"""Structured Streaming jobs: new-file delivery, running interval counts, continuous lookup loads."""
