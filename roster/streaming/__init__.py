"""Incremental, restartable intake of feed drops with Structured Streaming."""
