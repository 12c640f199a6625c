"""Readers, writers and payload selection."""
