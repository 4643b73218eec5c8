"""Structured Streaming outputs: silver posts and the four facts from one topic stream."""
