"""Readers and writers for declared tables, keyed target tables, export files and reports."""
