"""DataFrame transformations, from row validation to building the index and its bulletin."""
