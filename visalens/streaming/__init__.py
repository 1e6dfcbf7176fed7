"""Structured Streaming ingests that survive restarts."""
