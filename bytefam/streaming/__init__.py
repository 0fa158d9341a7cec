"""Structured Streaming jobs that keep byte histograms and totals up to date."""
