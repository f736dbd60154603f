"""Readers, writers and upload parsers."""
