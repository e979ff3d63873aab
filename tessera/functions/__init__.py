"""Reusable column expressions: calendar fields, exact money, text, tags."""
