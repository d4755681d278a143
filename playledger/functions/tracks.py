"""Column expressions for the nested track objects found in most responses. Missing fields yield null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000

# Release dates have year, month or day precision. Year 0000 means unknown.
_RELEASE_DATE_PATTERN = r"^(?!0000)\d{4}(-\d\d){0,2}\z"


def list_length(array_col: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(array_col), F.lit(0))


def primary_artist(artists: Column | str) -> Column:
    """Return the first artist as a struct of `id` and `name`. The rest are featured artists."""
    return F.get(artists, 0)


def first_image_url(images: Column | str) -> Column:
    """Return the URL of the first image."""
    return F.get(images, 0)["url"]


def duration_minutes(duration_ms: Column) -> Column:
    """Convert milliseconds to fractional minutes."""
    return duration_ms / MS_PER_MINUTE


def total_ms(duration_ms: str = "duration_ms") -> Column:
    """Sum durations in milliseconds, treating nulls as 0. A double holds any realistic total without overflow."""
    return F.coalesce(F.sum(F.col(duration_ms).cast("double")), F.lit(0.0))


def total_minutes(duration_ms: str = "duration_ms") -> Column:
    """Return the `total_ms` aggregate in minutes."""
    return duration_minutes(total_ms(duration_ms))


def parse_release_date(text: Column) -> Column:
    """Parse a release date, defaulting month and day to 1. Malformed or invalid dates yield null."""
    return F.when(text.rlike(_RELEASE_DATE_PATTERN), text.try_cast("date"))


def progress_percent(progress_ms: Column, duration_ms: Column) -> Column:
    """Return playback progress as a percentage, rounded half to even to one decimal place. It may exceed 100.

    Decimal arithmetic detects exact ties that floating point would miss. A zero duration yields null.
    """
    percent = F.try_divide(
        progress_ms.cast("decimal(19,0)") * 100, duration_ms.cast("decimal(19,0)")
    )
    return F.bround(percent, 1).cast("double")


def track_columns(track: Column) -> dict[str, Column]:
    """Flatten a track struct into columns, keyed by the names used in every table."""
    artist = primary_artist(track["artists"])
    album = track["album"]
    return {
        "track_id": track["id"],
        "track_name": track["name"],
        "artist": artist["name"],
        "artist_id": artist["id"],
        "album": album["name"],
        "album_id": album["id"],
        "album_release_date": parse_release_date(album["release_date"]),
        "album_art_url": first_image_url(album["images"]),
        "track_number": track["track_number"],
        "duration_ms": track["duration_ms"],
        "popularity": track["popularity"],
        "explicit": track["explicit"],
    }
