"""Structured Streaming jobs that keep reports current as records arrive."""
