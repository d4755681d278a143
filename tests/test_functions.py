from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import functions as F

from playledger.functions import tags, times, tracks
from playledger.model.feeds import TRACK
from tests.builders import make_df, track
from tests.compare import collect_sorted_rows


def evaluate(spark, data_type, column_fn, values):
    """Apply a column function to each value and return a dict mapping inputs to results."""
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        collect_sorted_rows(input_df.select("value", column_fn(F.col("value"))))
    )


def test_played_at_is_parsed_strictly_and_truncated_to_milliseconds(spark):
    expected = {
        "2024-01-01T23:59:59.9996Z": datetime(2024, 1, 1, 23, 59, 59, 999000),
        "2024-01-01T01:00:00+02:00": datetime(2023, 12, 31, 23),
        "2024-01-01T01:00:00.1234567891-03:30": datetime(2024, 1, 1, 4, 30, 0, 123000),
        "1969-12-31T23:59:59.9996Z": datetime(1969, 12, 31, 23, 59, 59, 999000),
    }
    invalid = [
        "2024-01-01T01:00:00",
        "2024-01-01 01:00:00Z",
        "2023-02-29T01:00:00Z",
        "2024-01-01T01:00:60Z",
    ]
    invalid += ["0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-01:00"]
    expected |= dict.fromkeys(
        [*invalid, "2024-01-01T01:00:00Z\n", "0000-01-01T01:00:00Z", "now", "", None]
    )
    assert evaluate(spark, "string", times.parse_played_at, expected) == expected


def test_parses_release_dates_with_year_month_or_day_precision(spark):
    expected = {
        "1999": date(1999, 1, 1),
        "1999-03": date(1999, 3, 1),
        "1999-03-04": date(1999, 3, 4),
    }
    expected |= dict.fromkeys(
        [
            "0000",
            "0000-01-01",
            "",
            "1999-02-30",
            "1999-00",
            "1999-03-04 junk",
            " 1999",
            None,
        ]
    )
    assert evaluate(spark, "string", tracks.parse_release_date, expected) == expected


def test_calendar_fields_use_utc_regardless_of_session_time_zone(spark):
    def concat_calendar_fields(timestamp):
        extractors = (
            times.utc_date,
            times.utc_week,
            times.utc_month,
            times.utc_hour,
            times.utc_text,
        )
        return F.concat_ws("|", *(extract(timestamp) for extract in extractors))

    expected = {
        datetime(
            2024, 4, 1
        ): "2024-04-01|2024-04-01|2024-04-01|0|2024-04-01 00:00:00.000",
        datetime(
            2024, 3, 10, 2, 30, 0, 100999
        ): "2024-03-10|2024-03-04|2024-03-01|2|2024-03-10 02:30:00.100",
        datetime(
            1969, 12, 31, 23, 59, 59, 999999
        ): "1969-12-31|1969-12-29|1969-12-01|23|1969-12-31 23:59:59.999",
        None: "",
    }
    assert evaluate(spark, "timestamp", concat_calendar_fields, expected) == expected


def test_progress_percent_matches_exact_half_even_rounding(spark):
    pairs = [
        (progress, duration)
        for progress in range(-300, 210_001, 100)
        for duration in (200_000, 180_000, 7)
    ]
    pairs += [(2**63 - 1, 2**62), (1, 0), (None, 5), (5, None)]
    percent = tracks.progress_percent(F.col("progress"), F.col("duration"))
    input_df = make_df(spark, "progress bigint, duration bigint", pairs)
    for progress, duration, actual in collect_sorted_rows(
        input_df.select("*", percent)
    ):
        is_defined = progress is not None and duration
        assert actual == (
            float(round(Fraction(100 * progress, duration), 1)) if is_defined else None
        )


def test_missing_track_fields_are_null(spark):
    complete_track = track(
        "t", "lead", "guest", album={"images": [{"url": "first"}, {"url": "second"}]}
    )
    rows = [
        (1, complete_track),
        (2, track("t", album={"images": []})),
        (3, {"artists": [None]}),
        (4, None),
    ]
    flattened_df = make_df(spark, f"number int, track {TRACK}", rows).withColumns(
        tracks.track_columns(F.col("track"))
    )
    assert collect_sorted_rows(
        flattened_df, "number", "track_id", "artist_id", "album_art_url"
    ) == [
        (1, "t", "lead", "first"),
        (2, "t", None, None),
        (3, None, None, None),
        (4, None, None, None),
    ]


def test_genres_are_lowercased_by_unicode_rules_and_not_trimmed(spark):
    raw_tags = [" Rock ", "ÉLECTRO", "İndie", "ΧΟΡΟΣ", "🎧 Picks"]
    assert evaluate(spark, "string", tags.normalize_genre, raw_tags) == {
        tag: tag.lower() for tag in raw_tags
    }
