"""DataFrame-to-DataFrame transformations that perform no writes."""
