"""Readers, writers and shared scratch storage for intermediate results."""
