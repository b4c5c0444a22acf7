"""Readers for the project's tables, the post archive CSV and line streams."""
