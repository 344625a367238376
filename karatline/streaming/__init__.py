"""Structured Streaming jobs for publishing and loading prices, storing answers, and live monitoring."""
