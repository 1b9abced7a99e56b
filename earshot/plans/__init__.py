"""Reusable query patterns for handling data skew and recovering from executor failures."""
