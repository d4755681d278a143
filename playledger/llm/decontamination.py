"""Detect benchmark contamination in training texts with spaced seeds, using only Spark SQL functions.

A seed hashes the words at the 1s of a mask and ignores those at the 0s, so it tolerates substitutions there.
Benchmark seeds are joined to the seeds at every position of every text, after a Bloom filter drops nearly all text
seeds before the shuffle. Each hit aligns an item with a text, and the alignment is verified word by word.

Boilerplate shared by many items and many texts would cause a many-to-many join explosion. To avoid this, the words
around a hit on a common seed are rehashed with masks that ignore at most the allowed number of substitutions. One
lookup of this verification hash (`proof`) shows whether any item overlaps there, however many contain the phrase.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.frames import bloom_filter_rows, text_digest
from playledger.operators.joins import BROADCAST_ROWS, broadcast_if_small, skew_join
from playledger.scratch import materialize, materialize_with_count

WORD = r"[\p{L}\p{M}\p{N}]+"
ADDED = (
    "contaminated",
    "benchmark_items",
    "item_id",
    "first_word",
    "overlap_words",
    "substitutions",
)
# A seed is common if it occurs more than this many times in the benchmark. The value does not affect results.
COMMON_PLACES = 32
_ALIGNMENT = ("digest", "item", "length", "start - item_start as shift")


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `words` consecutive aligned words with at most `substitutions` mismatches.

    The `masks` must be lossless: for any set of substitution positions, some mask placement must avoid them all.
    """

    words: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("11101111", "1100110111", "11101001011")

    def __post_init__(self):
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.words - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.words), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks would miss an overlap with substitutions at {mismatches}"
                )

    @property
    def shortest_item(self) -> int:
        """The minimum number of words needed to produce a seed."""
        return min(map(len, self.masks))

    def proof_masks(self) -> list[list[bool]]:
        """Return masks of the words that must match: one per substitution pattern and one per short item length."""
        positions = range(self.words)
        spaced = [
            [i not in mismatches for i in positions]
            for mismatches in combinations(positions, self.substitutions)
        ]
        return spaced + [
            [True] * length for length in range(self.shortest_item, self.words)
        ]


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    text_col: str = "text",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Add a `contaminated` flag and the number of distinct overlapping `benchmark_items` to each document.

    The benchmark needs `item_id` and `text` columns. The overlap with the most matching words is reported as
    `item_id`, `first_word` (zero-based position in the document), `overlap_words` (length) and `substitutions`.
    Ties are broken by lowest item ID, then position. These columns are null for clean documents.

    Words are runs of letters and digits, compared in lower case. Items shorter than the rule's overlap must match
    exactly and in full. Items that are null or shorter than every mask are ignored, and items with the same words
    are deduplicated to the lowest ID. Null and empty texts are clean, long texts are not truncated, and duplicate
    rows are preserved. No other column is inspected. An empty benchmark leaves all documents clean. Output columns
    replace input columns with the same name.
    """
    best = F.min(
        F.struct(F.expr("substitutions - overlap_words as unmatched"), *ADDED[2:])
    )
    per_text = _find_overlaps(
        docs, benchmark, rule, text_col, broadcast_rows, every_item=True
    ).groupBy("digest")
    summary, count = materialize_with_count(
        per_text.agg(F.count_distinct("item").alias("items"), best.alias("best"))
    )
    lookup = broadcast_if_small(summary, count, broadcast_rows).alias("found")
    records = docs.drop(*ADDED).select(
        F.struct("*").alias("record"), text_digest(text_col).alias("digest")
    )
    return records.join(lookup, "digest", "left").select(
        "record.*",
        F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items", F.lit(0)).alias("benchmark_items"),
        *(f"best.{name}" for name in ADDED[2:]),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    text_col: str = "text",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return the documents that `flag_contamination` considers clean, with their columns unchanged."""
    overlaps = _find_overlaps(
        docs, benchmark, rule, text_col, broadcast_rows, every_item=False
    )
    digests, count = materialize_with_count(overlaps.select("digest").distinct())
    records = docs.select(
        F.struct("*").alias("record"), text_digest(text_col).alias("digest")
    )
    return records.join(
        broadcast_if_small(digests, count, broadcast_rows), "digest", "left_anti"
    ).select("record.*")


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule,
    text_col: str,
    broadcast_rows: int,
    every_item: bool,
) -> DataFrame:
    """Return verified alignments between distinct texts (`digest`) and benchmark items (`item`).

    Return all of them if `every_item` is true, and otherwise at least one per contaminated text.
    """
    distinct_items = benchmark.groupBy(_word_hashes("text").alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    items = materialize(
        distinct_items.withColumn("item", F.monotonically_increasing_id())
    )
    item_seeds, seed_count = materialize_with_count(
        _seed_hashes(items, rule.masks)
        .filter("seed is not null")
        .selectExpr("seed", "item", "start as item_start", "size(words) as length")
    )
    texts = docs.select(
        text_digest(text_col).alias("digest"), F.col(text_col).alias("text")
    )
    text_seeds = _seed_hashes(
        texts.select("digest", _word_hashes("text").alias("words")), rule.masks
    ).drop("words")
    hits = bloom_filter_rows(text_seeds, item_seeds, "seed", seed_count)

    def align(hits: DataFrame) -> DataFrame:
        return hits.join(
            broadcast_if_small(item_seeds, seed_count, broadcast_rows), "seed"
        ).selectExpr(*_ALIGNMENT)

    common_seeds, common_count = materialize_with_count(
        item_seeds.groupBy("seed").count().filter(F.col("count") > COMMON_PLACES)
    )
    if common_count:
        hits = materialize(hits.distinct())
        common_hits, common_item_seeds = (
            seeds.join(common_seeds, "seed", "left_semi")
            for seeds in (hits, item_seeds)
        )
        common_alignments = _align_by_common_seeds(
            texts, common_hits, items, common_item_seeds, rule, every_item
        )
        candidates = align(hits.join(common_seeds, "seed", "left_anti")).unionByName(
            common_alignments
        )
    else:
        candidates = align(hits)
    alignments, count = materialize_with_count(candidates.distinct())

    # A seeded item has at least one seed per mask length of words, so the seed count also bounds the items' size.
    seeded_items = items.filter(
        F.size("words") >= rule.shortest_item
    ).withColumnRenamed("words", "item_words")
    aligned = (
        _tokenize_candidates(texts, alignments, count)
        .join(broadcast_if_small(alignments, count, broadcast_rows), "digest")
        .withColumn(
            "words",
            F.expr("slice(words, greatest(shift, 0) + 1, length + least(shift, 0))"),
        )
        .join(broadcast_if_small(seeded_items, seed_count, broadcast_rows), "item")
    )
    return _verified(aligned, rule)


def _align_by_common_seeds(
    texts: DataFrame,
    hits: DataFrame,
    items: DataFrame,
    item_seeds: DataFrame,
    rule: OverlapRule,
    every_item: bool,
) -> DataFrame:
    """Align only the texts that share a verification hash with an item.

    Each text is aligned with all the items it hits if `every_item` is true, and otherwise with one.
    """
    (hits, hit_count), item_seeds = materialize_with_count(hits), materialize(
        item_seeds
    )
    item_hashes = _verification_hashes(
        items, item_seeds.withColumnRenamed("item_start", "start"), "item", rule
    )
    first_item_by_hash, count = materialize_with_count(
        item_hashes.filter(F.size("mask") == F.least("length", F.lit(rule.words)))
        .groupBy("proof")
        .agg(F.expr("min(struct(item, length, start as item_start)) as holder"))
    )
    text_hashes = _verification_hashes(
        _tokenize_candidates(texts, hits, hit_count), hits, "digest", rule
    )
    matches = bloom_filter_rows(text_hashes, first_item_by_hash, "proof", count).join(
        first_item_by_hash, "proof"
    )
    if every_item:
        contaminated_hits = materialize(
            hits.join(matches.select("digest").distinct(), "digest")
        )
        return skew_join(
            contaminated_hits, item_seeds, "seed", spread_by="digest"
        ).selectExpr(*_ALIGNMENT)
    first_matches = matches.groupBy("digest").agg(
        F.min(F.struct("start", "holder")).alias("first")
    )
    return first_matches.select("digest", "first.start", "first.holder.*").selectExpr(
        *_ALIGNMENT
    )


def _verification_hashes(
    texts: DataFrame, seeds: DataFrame, key: str, rule: OverlapRule
) -> DataFrame:
    """Return one row per verification mask and `start` whose window can cover a seed, with its hash as `proof`."""
    starts = f"explode(sequence(greatest(start - {rule.words - rule.shortest_item}, 0), start)) as start"
    windows = texts.join(seeds.selectExpr(key, starts).distinct(), key).selectExpr(
        key,
        "start",
        "size(words) as length",
        f"slice(words, start + 1, {rule.words}) as words",
    )
    masks = F.explode(
        F.from_json(F.lit(json.dumps(rule.proof_masks())), "array<array<boolean>>")
    )
    selected_words = (
        F.when(F.get("mask", position), F.get("words", position))
        for position in range(rule.words)
    )
    masked_windows = windows.withColumn("mask", masks).filter(
        "size(mask) <= size(words)"
    )
    return masked_windows.withColumn("proof", F.xxhash64("mask", *selected_words))


def _tokenize_candidates(texts: DataFrame, hits: DataFrame, count: int) -> DataFrame:
    """Deduplicate and re-tokenize only the texts that pass a Bloom filter built from the `count` hits."""
    candidates = bloom_filter_rows(texts, hits, "digest", count).distinct()
    return candidates.select("digest", _word_hashes("text").alias("words"))


def _word_hashes(text_col: str) -> Column:
    return F.transform(
        F.regexp_extract_all(F.lower(text_col), F.lit(WORD), 0),
        lambda word: F.xxhash64(word),
    )


def _seed_hashes(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Return one row per mask and `start` in `words`, with its hash as `seed` (null if the mask runs past the end)."""
    length, start = F.size("words"), F.col("start")
    last_start = length - min(map(len, masks))

    def hash_seed(mask: str) -> Column:
        selected_words = (
            F.get("words", start + offset) for offset in _mask_offsets(mask)
        )
        return F.when(
            start + len(mask) <= length,
            F.xxhash64(F.lit(int(mask, 2)), *selected_words),
        )

    starts = F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    return texts.withColumn("start", starts).withColumn(
        "seed", F.explode(F.array(*map(hash_seed, masks)))
    )


def _verified(aligned: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the alignments that contain an overlap, each with the span from its first overlap to its last.

    `words` is the slice of the text aligned with the item, and positions are relative to the item. `breaks` holds
    the position before that slice and every mismatch. A span may contain up to `rule.substitutions` mismatches.
    """
    shift = F.col("shift")
    length = F.col("length")
    breaks = F.col("breaks")
    begin = F.greatest(F.lit(0), -shift)
    end = begin + F.size("words")

    def matches_at(position: Column) -> Column:
        return F.get("item_words", position) == F.get("words", position - begin)

    def build_span(boundary: Column, i: Column) -> Column:
        tolerance = F.when(length >= rule.words, rule.substitutions).otherwise(0)
        return F.struct(
            (boundary + 1).alias("begin"),
            F.coalesce(F.get(breaks, i + tolerance + 1), end).alias("end"),
        )

    def is_long_enough(span: Column) -> Column:
        return span["end"] - span["begin"] >= F.least(length, F.lit(rule.words))

    mismatches = F.filter(
        F.sequence(begin, end - 1), lambda position: ~matches_at(position)
    )
    covered_positions = F.sequence(
        F.array_min("stretches.begin"), F.array_max("stretches.end") - 1
    )
    first_match = F.array_min("matching")
    last_match = F.array_max("matching")
    span = F.struct(
        (first_match + shift).alias("first_word"),
        (last_match - first_match + 1).alias("overlap_words"),
        (last_match - first_match + 1 - F.size("matching")).alias("substitutions"),
    )
    return (
        aligned.withColumn("breaks", F.array_prepend(mismatches, begin - 1))
        .withColumn(
            "stretches", F.filter(F.transform(breaks, build_span), is_long_enough)
        )
        .withColumn("matching", F.filter(covered_positions, matches_at))
        .select(
            "digest",
            "item",
            "item_id",
            F.inline(F.when(F.size("matching") > 0, F.array(span))),
        )
    )
