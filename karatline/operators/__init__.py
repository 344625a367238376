"""Skew-tolerant DataFrame operators shared across the analyses."""
