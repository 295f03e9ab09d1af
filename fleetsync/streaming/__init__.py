"""Streaming jobs: hourly change counts, latest readings, landing sessions."""
