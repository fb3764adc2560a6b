"""Streaming loads and monitors, built on Structured Streaming and safe to restart."""
