"""Readers and writers for all data sources and sinks."""
