"""Data quality checks for the polls, the topic, the price table and the schedule."""
