"""Analyses beyond the standard reports: reconciliations, sellers, distances and market baskets."""
