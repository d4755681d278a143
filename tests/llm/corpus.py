"""Builders for small test corpora. All words, insults and junk text are synthetic."""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ma", "mi", "to", "ra"],
    "zu": ["zür", "sch", "öl", "ber", "pf", "eng", "ück"],
    "ру": ["до", "ре", "ми", "жи", "ша", "ло", "ну"],
}
VOCABULARIES = {
    lang: ["".join(parts) for parts in product(syllables, repeat=3)]
    for lang, syllables in SYLLABLES.items()
}

# Intermediate column names used by the operators, plus two names that require quoting.
CONFLICTING_COLUMNS = [
    *(
        "id",
        "record",
        "digest",
        "node",
        "count",
        "row",
        "words",
        "seed",
        "start",
        "ticket",
        "bucket",
        "label",
    ),
    *(
        "features",
        "probability",
        "size",
        "bytes",
        "component",
        "doc",
        "rare",
        "suffix",
        "a.b",
        "c`d",
    ),
]


def generate_text(seed: int, num_words: int, language: str = "ka") -> str:
    return " ".join(random.Random(seed).choices(VOCABULARIES[language], k=num_words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    texts = [
        None,
        "",
        " \t\r\n",
        "12 + 3 = ?",
        "🎧 \x00 …",
        "k" * 100_000,
        generate_text(1, 60_000),
    ]
    duplicates = [(-20, generate_text(2, 30))] * 2 + [
        (-20, generate_text(3, 30)),
        (None, generate_text(4, 30)),
        (None, None),
    ]
    return [(-1 - index, text) for index, text in enumerate(texts)] + duplicates


def make_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, DOCS_SCHEMA, rows)


def add_conflicting_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Add columns that may collide with an operator's columns, each holding its own name as a literal."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *result_columns)),
    )


def assert_extra_columns_preserved(result: list[dict]) -> None:
    assert result and all(
        row[name] == name for row in result for name in CONFLICTING_COLUMNS
    )


def records(df: DataFrame) -> list[dict]:
    assert len(set(df.columns)) == len(df.columns)
    return df.toArrow().to_pylist()


def compute_component_min_ids(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the minimum non-null ID in each node's connected component. Edges are pairs of indices into `ids`."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
