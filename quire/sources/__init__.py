"""Readers for the landed feeds, the landing listing and the lookup tables."""
