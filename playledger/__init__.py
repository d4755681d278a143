"""Spark pipelines for multi-listener listening history, genres, rankings and player state."""
