"""DataFrame transformations that work for any feed."""
