"""Readers and writers for landing files, topics, silver and the serving tables."""
