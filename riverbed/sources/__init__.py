"""Readers: text lines and shard files, sequences, message topics, JSON and CDC feeds, JDBC."""
