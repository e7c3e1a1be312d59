"""Structured Streaming jobs: delay reports, leg upserts, previews, word counts."""
