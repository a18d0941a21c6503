"""Structured Streaming jobs: process feed files and rows as they land."""
