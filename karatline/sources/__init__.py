"""Data sources and sinks: datasets, topics, stored tables and JSON exports."""
