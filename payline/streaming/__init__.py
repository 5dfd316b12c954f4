"""Structured Streaming jobs over an arriving sales feed."""
