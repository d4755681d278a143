"""Parse landed JSON lines into typed responses and quarantine malformed lines."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.model.feeds import FEEDS, Feed
from playledger.model.tables import Table
from playledger.operators.constraints import (
    UNIQUE_KEY_RULE,
    ConstraintViolation,
    primary_key_violations,
)
from playledger.operators.ordering import first_row_per_group
from playledger.plans.merging import append_unseen
from playledger.plans.parallel import run_in_parallel
from playledger.scratch import cached
from playledger.sources.landing import (
    LINE_KEY,
    OK,
    damaged_lines,
    parse_lines,
    extract_responses,
)
from playledger.sources.store import Store

_LINE_KEY_SCHEMA = {"source": "string", "line_id": "bigint"}

# `listener_id` is extracted from the raw text on a best-effort basis, so that account deletion covers malformed lines.
MALFORMED_LINES = Table(
    "damaged_lines",
    {
        **_LINE_KEY_SCHEMA,
        "kind": "string",
        "status": "string",
        "body": "string",
        "listener_id": "bigint",
    },
    key=LINE_KEY,
)
RESPONSE_TABLES = {
    feed: Table(feed.name, {**_LINE_KEY_SCHEMA, **feed.columns}, key=LINE_KEY)
    for feed in FEEDS
}


def quarantine_malformed_lines(lines: DataFrame, store: Store) -> None:
    """Quarantine lines that are not valid responses, skipping any already quarantined."""
    with cached(damaged_lines(parse_lines(lines))) as malformed_lines:
        _quarantine(malformed_lines, store)


def _quarantine(malformed_lines: DataFrame, store: Store) -> None:
    listener_id = F.regexp_extract(
        "body", r'"listener_id"\s*:\s*"?(-?\d+)', 1
    ).try_cast("bigint")
    append_unseen(
        malformed_lines.withColumn("listener_id", listener_id), MALFORMED_LINES, store
    )


@contextmanager
def landed_responses(lines: DataFrame, store: Store) -> Iterator[dict[Feed, DataFrame]]:
    """Parse the lines once, quarantine the malformed ones, and yield the responses keyed by feed."""
    body_if_malformed = F.when(F.col("status") != OK, F.col("body"))
    with cached(
        parse_lines(lines).withColumn("body", body_if_malformed)
    ) as parsed_lines:
        _quarantine(damaged_lines(parsed_lines), store)
        yield {feed: extract_responses(parsed_lines, feed) for feed in FEEDS}


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate landed responses by `response_id`, keeping the first to arrive."""
    return first_row_per_group(responses, ["response_id"], LINE_KEY).drop(*LINE_KEY)


def load_landed_lines(lines: DataFrame, store: Store) -> None:
    """Append each valid line to its feed's typed table and quarantine the rest.

    Uniqueness is validated once, on the key columns alone, to avoid shuffling payloads.
    """
    if not primary_key_violations(lines, LINE_KEY).isEmpty():
        raise ConstraintViolation(
            f"the landed lines break the rule '{UNIQUE_KEY_RULE}'"
        )
    with landed_responses(lines, store) as feeds:
        jobs = (
            partial(append_unseen, feeds[feed], table, unique=True)
            for feed, table in RESPONSE_TABLES.items()
        )
        run_in_parallel(store, *jobs)
