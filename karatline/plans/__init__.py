"""Analyses defined as lazy DataFrame plans.

Each analysis is a function of DataFrames. A matching `query_<name>(spark, folder)` runs it
on a dataset folder, and the package's `sql` module provides an equivalent plain SQL query
that the tests use as a reference.
"""
