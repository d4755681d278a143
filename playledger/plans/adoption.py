"""Registering a table exported by another system."""

from playledger.model.tables import Table
from playledger.operators.constraints import (
    UNIQUE_KEY_RULE,
    ConstraintViolation,
    column_violations,
    primary_key_violations,
)
from playledger.sources.archive import read_export
from playledger.sources.store import Store


def adopt_export(store: Store, table: Table, path: str) -> None:
    """Create a table from a Parquet export after validating the table's constraints. The export is not copied."""
    if store.exists(table):
        raise ValueError(f"table {table.name} already exists")
    rows = read_export(store.spark, path, table)
    checks = column_violations(rows, table).collect()
    violated_rules = [
        f"{check.column_name}: {check.rule}" for check in checks if check.violations
    ]
    if not primary_key_violations(rows, table.key).isEmpty():
        violated_rules.append(UNIQUE_KEY_RULE)
    if violated_rules:
        raise ConstraintViolation(
            f"{path} breaks the rules {violated_rules} of {table.name}"
        )
    store.create_from_export(table, path, checks[0].checked_rows)
