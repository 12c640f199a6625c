"""Structured Streaming jobs: landing chart pages and maintaining the popularity fact."""
