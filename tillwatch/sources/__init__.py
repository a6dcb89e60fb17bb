"""Readers for raw sources and utilities to write, reload, export and publish tables."""
