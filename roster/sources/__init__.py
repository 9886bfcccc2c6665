"""Readers, the raw delimited-feed parser and table sinks."""
