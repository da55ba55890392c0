"""Structured Streaming loads that survive restarts without double counting."""
