import json

import pytest
from pyspark.sql import functions as F

from playledger.analytics.quality import landing_schema_drift
from playledger.model.feeds import QUEUE_POLLS
from playledger.operators.constraints import ConstraintViolation
from playledger.plans.landed import MALFORMED_LINES, RESPONSE_TABLES, load_landed_lines
from playledger.sources.landing import write_landing_lines, parse_lines, read_lines
from playledger.sources.store import Store
from tests.builders import LINES_SCHEMA, make_df
from tests.compare import collect_sorted_rows

ENVELOPE = '"response_id":1,"listener_id":2,"fetched_at":"2024-04-01T00:00:00Z"'
VALID_BODY = "{" + ENVELOPE + "}"


def make_body(fields):
    return "{" + ENVELOPE + "," + fields + "}"


# All invalid and malformed lines below are synthetic test data.
EXPECTED_STATUSES = {
    VALID_BODY: "ok",
    f" {VALID_BODY}\r\n": "ok",
    make_body('"queue":null,"extra":{"_end":1},"_end":"2"'): "ok",
    make_body('"queue":[null,{"name":"\\u00e9","unknown":[1]}]'): "ok",
    make_body('"queue":"none"'): "invalid",
    make_body('"queue":{}'): "invalid",
    make_body('"queue":[7]'): "invalid",
    make_body('"queue":[{"explicit":"true"}]'): "invalid",
    make_body('"queue":[{"album":{"images":[[]]}},{}]'): "invalid",
    make_body('"queue":[{"duration_ms":"1"}]'): "invalid",
    VALID_BODY.replace('"listener_id":2', '"listener_id":null'): "invalid",
    VALID_BODY.replace("listener_id", "Listener_id"): "invalid",
    VALID_BODY.replace("00Z", "00"): "invalid",
    "{}": "invalid",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    "<html>Bad gateway</html>": "malformed",
    VALID_BODY[:-1]: "malformed",
    f"[{VALID_BODY}]": "malformed",
    f"{VALID_BODY} x": "malformed",
    f"{VALID_BODY}]": "malformed",
    f"{VALID_BODY},{VALID_BODY}": "malformed",
    VALID_BODY + VALID_BODY: "malformed",
    VALID_BODY.replace('"', "'"): "malformed",
    make_body(""): "malformed",
    make_body('"extra":NaN'): "malformed",
    make_body('"extra":"line\nbreak"'): "malformed",
}


def lines(spark, bodies, kind="queue_polls"):
    rows = [(line_id, kind, body) for line_id, body in enumerate(bodies)]
    return make_df(spark, LINES_SCHEMA, rows).withColumn("source", F.lit("test"))


def collect_statuses(parsed_df):
    return [
        status
        for *_, status in collect_sorted_rows(parsed_df, "source", "line_id", "status")
    ]


def test_parse_lines_assigns_expected_status(spark):
    assert (
        dict(
            zip(
                EXPECTED_STATUSES,
                collect_statuses(parse_lines(lines(spark, EXPECTED_STATUSES))),
            )
        )
        == EXPECTED_STATUSES
    )
    assert collect_statuses(
        parse_lines(lines(spark, [VALID_BODY, "{"], kind="mystery"))
    ) == ["invalid", "malformed"]


def test_line_truncated_at_any_offset_is_malformed(spark):
    full_body = make_body(
        '"queue":[{"name":"a}]\\"","artists":[{"id":"x"}],"album":{"images":[]}},{"duration_ms":12}]'
    )
    prefixes = [full_body[:length] for length in range(len(full_body) + 1)]
    assert collect_statuses(parse_lines(lines(spark, prefixes))) == ["malformed"] * len(
        full_body
    ) + ["ok"]


def test_landing_file_round_trip_preserves_order_and_status(spark, tmp_path):
    write_landing_lines(
        lines(spark, EXPECTED_STATUSES).repartition(3), f"{tmp_path}/landing"
    )
    assert collect_statuses(
        parse_lines(read_lines(spark, f"{tmp_path}/landing"))
    ) == list(EXPECTED_STATUSES.values())


def test_line_ids_are_sequential_across_file_splits(configured, tmp_path):
    spark = configured({"spark.sql.files.maxPartitionBytes": "500"})
    partition_dir = tmp_path / "kind=queue_polls" / "2024-04-01"
    partition_dir.mkdir(parents=True)
    bodies = [json.dumps({"number": number}) for number in range(300)]
    (partition_dir / "polls.jsonl").write_text("\n".join(bodies))
    rows = collect_sorted_rows(
        read_lines(spark, str(tmp_path)), "line_id", "kind", "body"
    )
    assert [row[1:] for row in rows] == [("queue_polls", body) for body in bodies]
    assert [line_id for line_id, *_ in rows] == list(range(1, len(bodies) + 1))


def test_load_is_idempotent_across_split_sizes_and_read_avoids_shuffle(
    configured, tmp_path
):
    partition_dir = tmp_path / "landing" / "kind=queue_polls"
    partition_dir.mkdir(parents=True)
    for filename in ("1.jsonl", "2.jsonl"):
        (partition_dir / filename).write_text(
            "\n".join([VALID_BODY, VALID_BODY, "{"] * 30)
        )
    for split_size in ("700", "1900"):
        spark = configured(
            {
                "spark.sql.files.maxPartitionBytes": split_size,
                "spark.sql.files.openCostInBytes": "0",
            }
        )
        store, lines_df = Store(spark, str(tmp_path / "store")), read_lines(
            spark, str(tmp_path / "landing")
        )
        load_landed_lines(lines_df, store)
        assert [
            store.read(table).count()
            for table in (RESPONSE_TABLES[QUEUE_POLLS], MALFORMED_LINES)
        ] == [120, 60]
        assert (
            "partitioning"
            not in lines_df._jdf.queryExecution().executedPlan().toString()
        )


def test_duplicate_line_keys_raise_constraint_violation(spark, store):
    with pytest.raises(ConstraintViolation, match="key: unique"):
        load_landed_lines(
            lines(spark, [VALID_BODY]).union(lines(spark, [VALID_BODY])), store
        )


def test_each_line_is_stored_once_in_typed_table_or_quarantine(spark, store):
    for _ in range(2):
        load_landed_lines(lines(spark, [VALID_BODY, "{", VALID_BODY, "{}"]), store)
    assert collect_sorted_rows(
        store.read(RESPONSE_TABLES[QUEUE_POLLS]), "line_id", "listener_id"
    ) == [(0, 2), (2, 2)]
    quarantined = collect_sorted_rows(
        store.read(MALFORMED_LINES), "line_id", "status", "body"
    )
    assert quarantined == [(1, "malformed", "{"), (3, "invalid", "{}")]
    assert all(store.exists(table) for table in RESPONSE_TABLES.values())


def test_schema_drift_counts_duplicate_field_once_per_line(spark):
    drift_df = landing_schema_drift(
        lines(spark, ["{}", '{"queue":null,"queue":[],"Queue":1}', '{"queue":'])
    )
    assert collect_sorted_rows(drift_df.drop("kind")) == [
        ("Queue", 1, 0.5, 1, False),
        ("queue", 1, 0.5, 1, True),
    ]
