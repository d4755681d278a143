"""Type, primary key, not-null and length constraints for stored tables, none of which Parquet enforces."""

from collections.abc import Iterable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.times import MILLISECOND, floor_time, play_time_buckets
from playledger.functions.tracks import duration_minutes
from playledger.model.tables import Table

UNIQUE_KEY_RULE = "key: unique"
DERIVED_COLUMNS = (
    "duration_min",
    "played_at_minute_utc",
    "played_at_hour_utc",
    "played_at_date_utc",
)


class ConstraintViolation(ValueError):
    """Raised when rows violate a table's constraints. The table is left unchanged."""


class ColumnRule(NamedTuple):
    column: str
    rule: str
    broken: Column


@cache
def _derived_column_exprs() -> dict[str, Column]:
    return {
        "duration_min": duration_minutes(F.col("duration_ms")),
        **play_time_buckets("played_at_utc"),
    }


def select_table_columns(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns in schema order, computing any derived columns missing from `df`."""
    missing = [
        name
        for name in DERIVED_COLUMNS
        if name in table.columns and name not in df.columns
    ]
    expected_types = {
        name: data_type
        for name, data_type in table.columns.items()
        if name not in missing
    }
    if df.dtypes != list(expected_types.items()):
        df = df.selectExpr(
            *(
                f"cast({name} as {data_type}) as {name}"
                for name, data_type in expected_types.items()
            )
        )
    if missing:
        df = df.withColumns(
            {name: _derived_column_exprs()[name] for name in missing}
        ).selectExpr(*table.columns)
    return df


def conform_schema(df: DataFrame, table: Table) -> DataFrame:
    """Conform external data with `select_table_columns`, truncating timestamps to the stored millisecond precision."""
    timestamp_columns = [
        name for name, data_type in table.columns.items() if data_type == "timestamp"
    ]
    return select_table_columns(df, table).withColumns(
        {name: floor_time(name, MILLISECOND) for name in timestamp_columns}
    )


def column_rules(
    table: Table, columns: Iterable[str] | None = None
) -> list[ColumnRule]:
    """Return the rules for `columns` (default: all). Empty strings pass `not_null`, and nulls pass `max_length`."""
    rules = []
    for name in columns or table.columns:
        if name in table.required:
            rules.append(ColumnRule(name, "not_null", F.col(name).isNull()))
        if name in table.max_lengths:
            rules.append(
                ColumnRule(name, "max_length", F.length(name) > table.max_lengths[name])
            )
    return rules


def first_violated_rule(table: Table, columns: Iterable[str] | None = None) -> Column:
    """Return the first column rule a row violates as a string, or null for a valid row."""
    return F.coalesce(
        *(
            F.when(is_violated, f"{column}: {rule}")
            for column, rule, is_violated in column_rules(table, columns)
        )
    )


def with_violation(df: DataFrame, table: Table) -> DataFrame:
    """Add a `fault` column naming the violated rule, if any. All but one row per key are flagged as duplicates."""
    is_duplicate = (
        F.row_number().over(Window.partitionBy(*table.key).orderBy(*table.key)) > 1
    )
    # Evaluate column rules before the shuffle, so columns needed only for validation are not shuffled.
    checked_df = df.withColumn("fault", first_violated_rule(table))
    return checked_df.withColumn(
        "fault", F.coalesce("fault", F.when(is_duplicate, UNIQUE_KEY_RULE))
    )


def primary_key_violations(df: DataFrame, key: Iterable[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`."""
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def violation_count_exprs(rules: Sequence[ColumnRule]) -> dict[str, Column]:
    """Return named aggregate expressions for the total row count and each rule's violation count."""
    return {
        "checked": F.count("*"),
        **{
            f"{column}_{rule}": F.count_if(is_violated)
            for column, rule, is_violated in rules
        },
    }


def violation_report(
    totals: DataFrame, table: Table, rules: Sequence[ColumnRule]
) -> DataFrame:
    """Unpivot a single row of `violation_count_exprs` results into one row per rule."""
    stack_args = ", ".join(
        f"'{table.name}', '{column}', '{rule}', checked, {column}_{rule}"
        for column, rule, _ in rules
    )
    report = totals.selectExpr(f"stack({len(rules)}, {stack_args})")
    return report.toDF(
        "table_name", "column_name", "rule", "checked_rows", "violations"
    )


def column_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count the violations of each of the table's column rules in a single pass."""
    rules = column_rules(table)
    totals = df.agg(
        *(
            count_expr.alias(name)
            for name, count_expr in violation_count_exprs(rules).items()
        )
    )
    return violation_report(totals, table, rules)
