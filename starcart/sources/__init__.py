"""Readers and writers for data folders, daily shards, text dumps and tables with atomic commits."""
