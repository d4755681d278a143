"""Schema definitions for incoming responses and stored tables."""
