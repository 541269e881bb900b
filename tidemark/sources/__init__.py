"""Readers: document collections, CSV files and message topics."""
