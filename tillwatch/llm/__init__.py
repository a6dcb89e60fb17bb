"""Operators that turn web pages and documents into training data for language models."""

from tillwatch.session import register_modules_by_value

register_modules_by_value(__name__)
