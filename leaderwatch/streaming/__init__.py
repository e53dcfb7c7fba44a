"""Structured Streaming jobs that keep weekly results current as exports land."""
