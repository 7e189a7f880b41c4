"""DataFrame transformations that build the star schema without writing any tables."""
