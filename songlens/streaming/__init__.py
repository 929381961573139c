"""Structured Streaming jobs: requests answered as they arrive, feedback upserts and daily counts."""
