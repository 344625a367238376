"""Analyses of language model output: saved reports, reply parsing, and fact checks against price data."""
