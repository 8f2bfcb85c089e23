"""Shared test helpers: synthetic tables, brute-force reference implementations and row comparison."""
