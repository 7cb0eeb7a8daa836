"""Readers and writers for CSV exports, topics, the event log, the recommendation store, models and metrics."""
