"""Pipelines composed from the operators: the shop's tables, refresh stages and incremental updates."""
