"""Readers for landed trip pages, stored tables and JSON-lines archives."""
