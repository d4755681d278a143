import random
import re
from collections import Counter

import pytest

from playledger import scratch
from playledger.llm import decontamination, queries
from playledger.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contamination,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    records,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
DETAIL_COLUMNS = (
    "benchmark_items",
    "item_id",
    "first_word",
    "overlap_words",
    "substitutions",
)


def has_ngram_overlap(text, item):
    """Return whether the text and benchmark item share a word 13-gram, allowing up to 2 substitutions."""
    text, item = text.split(), item.split()
    return any(
        sum(
            text_word != item_word
            for text_word, item_word in zip(text[i : i + 13], item[j : j + 13])
        )
        <= 2
        for i in range(len(text) - 12)
        for j in range(len(item) - 12)
    )


def replace_words(text, *positions):
    return " ".join(
        "changed" if position in positions else word
        for position, word in enumerate(text.split())
    )


@pytest.mark.parametrize(
    "broadcast_rows, common_places",
    [(10**6, 32), (0, 32), (0, 0)],
    ids=["broadcast", "shuffled", "all seeds common"],
)
def test_flags_match_brute_force_on_truncated_and_edited_passages(
    configured, monkeypatch, broadcast_rows, common_places
):
    monkeypatch.setattr(decontamination, "COMMON_PLACES", common_places)
    spark = configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    items = [
        (item_id, generate_text(item_id, rng.randint(13, 30), "zu"))
        for item_id in range(4)
    ]
    docs = []
    for doc_id in range(300):
        passage = " ".join(
            rng.choice(items)[1].split()[rng.randint(0, 3) :][: rng.randint(11, 20)]
        )
        passage = replace_words(passage, *rng.sample(range(16), rng.randint(0, 4)))
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.randint(0, 3))} {passage} {generate_text(-doc_id, rng.randint(0, 3))}",
            )
        )

    expected = [
        (doc_id, any(has_ngram_overlap(text, item) for _, item in items))
        for doc_id, text in docs
    ]
    flagged_df = flag_contamination(
        make_docs_df(spark, docs),
        make_df(spark, ITEMS_SCHEMA, items),
        broadcast_rows=broadcast_rows,
    )
    assert collect_sorted_rows(flagged_df, "doc_id", "contaminated") == expected
    assert 60 < sum(flag for _, flag in expected) < 240
    clean_df = drop_contaminated(
        make_docs_df(spark, docs),
        make_df(spark, ITEMS_SCHEMA, items),
        broadcast_rows=broadcast_rows,
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (doc_id,) for doc_id, flag in expected if not flag
    ]


@pytest.fixture
def compared(monkeypatch):
    """Capture the candidate alignments that each search verifies word by word."""
    alignments, verify = [], decontamination._verified
    monkeypatch.setattr(
        decontamination,
        "_verified",
        lambda df, rule: alignments.append(df) or verify(df, rule),
    )
    return alignments


def test_common_phrase_creates_no_candidate_alignments_for_clean_documents(
    spark, compared
):
    phrase = generate_text(1, 8, "ру")
    items = [
        (item_id, f"{phrase} {generate_text(item_id, 20, 'zu')}")
        for item_id in range(200)
    ]
    docs = [
        (doc_id, f"{generate_text(doc_id, 9)} {phrase} {generate_text(-doc_id, 9)}")
        for doc_id in range(200)
    ] + [(-1, items[7][1])]
    flagged_df = flag_contamination(
        make_docs_df(spark, docs), make_df(spark, ITEMS_SCHEMA, items)
    )
    assert collect_sorted_rows(
        flagged_df.where("contaminated"), "doc_id", *DETAIL_COLUMNS
    ) == [(-1, 1, 7, 0, 28, 0)]
    assert compared[0].count() == len(items)


def test_drop_verifies_one_item_per_document_when_all_items_share_an_instruction(
    spark, compared
):
    instruction = generate_text(1, 15, "ру")
    items = [
        (item_id, f"{instruction} {generate_text(item_id, 20, 'zu')}")
        for item_id in range(200)
    ]
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {instruction if doc_id % 3 == 0 else ''}",
        )
        for doc_id in range(300)
    ]
    clean_df = drop_contaminated(
        make_docs_df(spark, docs), make_df(spark, ITEMS_SCHEMA, items)
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (doc_id,) for doc_id in range(300) if doc_id % 3
    ]
    assert compared[0].count() == 100


@pytest.mark.parametrize(
    "common_places", [32, 0], ids=["no seed common", "all seeds common"]
)
def test_locates_overlaps_and_requires_exact_match_for_short_items(
    spark, monkeypatch, common_places
):
    monkeypatch.setattr(decontamination, "COMMON_PLACES", common_places)
    first, second, short, too_short = (
        generate_text(seed, size, "zu") for seed, size in enumerate([30, 30, 9, 7])
    )
    items = [
        (7, first),
        (3, first.upper()),
        (2, second),
        (4, short),
        (5, too_short),
        (6, None),
        (None, "again " * 15),
    ]
    expected_by_text = {
        f"{generate_text(1, 50_000)} {replace_words(first, 10, 20).title().replace(' ', ', ')}!": (
            1,
            3,
            50_000,
            30,
            2,
        ),
        f"{first} {second}": (2, 2, 30, 30, 0),
        f"one two {short} three": (1, 4, 2, 9, 0),
        "again " * 200: (1, None, 0, 15, 0),
        f"{generate_text(2, 20)} {replace_words(short, 8)} {generate_text(3, 20)}": (
            0,
            None,
            None,
            None,
            None,
        ),
        too_short: (0, None, None, None, None),
    }
    flagged_df = flag_contamination(
        make_docs_df(spark, list(enumerate(expected_by_text))),
        make_df(spark, ITEMS_SCHEMA, items),
    )
    assert [
        row[1:] for row in collect_sorted_rows(flagged_df, "doc_id", *DETAIL_COLUMNS)
    ] == list(expected_by_text.values())


def test_handles_edge_case_rows(spark):
    docs_df = add_conflicting_columns(
        make_docs_df(spark, make_edge_case_rows()), "contaminated", "item_id"
    )
    leaked_texts = [generate_text(2, 30), generate_text(4, 30)]
    benchmark_df = add_conflicting_columns(
        make_df(spark, ITEMS_SCHEMA, list(enumerate(leaked_texts)))
    )
    flagged_rows = records(flag_contamination(docs_df, benchmark_df))
    clean_rows = records(drop_contaminated(docs_df, benchmark_df))
    expected = Counter(
        (doc_id, text, text in leaked_texts) for doc_id, text in make_edge_case_rows()
    )
    assert (
        Counter(
            (row["doc_id"], row["text"], row["contaminated"]) for row in flagged_rows
        )
        == expected
    )
    assert Counter(row["text"] for row in clean_rows) == Counter(
        text for _, text in make_edge_case_rows() if text not in leaked_texts
    )
    assert list(clean_rows[0]) == docs_df.columns
    assert_extra_columns_preserved(flagged_rows + clean_rows)


def test_handles_empty_inputs(spark):
    assert flag_contamination(
        make_docs_df(spark, []),
        make_df(spark, ITEMS_SCHEMA, [(1, generate_text(1, 20))]),
    ).isEmpty()
    assert (
        drop_contaminated(
            make_docs_df(spark, [(1, generate_text(1, 20))]),
            make_df(spark, ITEMS_SCHEMA, []),
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    OverlapRule(words=8, substitutions=0, masks=["11111111"])
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(substitutions=3)


def test_finds_all_full_benchmark_item_matches_without_python_udfs(
    spark, small_archive, monkeypatch
):
    materialized_dfs, write = [], scratch._written
    monkeypatch.setattr(
        scratch,
        "_written",
        lambda df, path: materialized_dfs.append(df) or write(df, path),
    )
    flagged_df = queries.benchmark_contamination(spark, small_archive)
    flagged_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(flagged_df.where("contaminated"), "doc_id")
    }

    def read_normalized_texts(table_name, id_column):
        rows = collect_sorted_rows(
            queries.read(spark, small_archive, table_name), id_column, "text"
        )
        return {
            row_id: " ".join(re.findall(r"[^\W_]+", text.lower()))
            for row_id, text in rows
        }

    items = read_normalized_texts("benchmark", "item_id").values()
    docs = read_normalized_texts("documents", "doc_id")
    assert flagged_ids and flagged_ids == {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*materialized_dfs, flagged_df]
    )
    assert "regexp_extract_all" in plans and not re.search(
        "Python|Pandas|InArrow", plans
    )
