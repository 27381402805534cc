"""Readers for the raw feeds (tables, topics, web-server logs) and writers."""
