"""Structured Streaming jobs that keep canonical tables current as payloads land."""
