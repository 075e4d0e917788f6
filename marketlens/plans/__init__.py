"""Lazy query plans for the marketplace tables: cleaning, validation, the four views and reports."""
