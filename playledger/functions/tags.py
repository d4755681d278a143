"""Column expressions that convert the tag service's tags to genres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

GENRES_PER_ARTIST = 5
# Placeholder stored when an artist's response has no tags, so that the artist is not looked up again.
UNKNOWN_GENRE = "unknown"


def top_tag_names(toptags: Column, limit: int = GENRES_PER_ARTIST) -> Column:
    """Return the raw names of a response's top tags. Duplicates and nulls count towards `limit`."""
    return F.slice(toptags["tag"]["name"], 1, limit)


def normalize_genre(tag: Column | str) -> Column:
    """Convert a tag to a genre by Unicode lowercasing, without trimming or mapping synonyms."""
    return F.lower(tag)
