"""Readers and writers for the feed: firehose lines, the event topic, stored tables."""
