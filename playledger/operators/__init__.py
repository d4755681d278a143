"""DataFrame transformations that neither read nor modify stored tables."""
