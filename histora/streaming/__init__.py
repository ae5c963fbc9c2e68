"""Structured Streaming jobs: histories and current state kept as data lands."""
