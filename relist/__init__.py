"""Spark jobs that migrate property listings to a catalog and a search table, and validate them."""
