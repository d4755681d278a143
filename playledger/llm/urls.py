"""URL-based page filtering: explicit rules first, then gradient-boosted trees on lexical features."""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.frames import sample_by_hash
from playledger.scratch import cached, materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
OUTPUT_COLUMNS = ("host", "path", "rule", "block_score", "verdict")

# Pseudo-count of URLs used to smooth each suffix's block rate towards the global rate.
SUFFIX_SMOOTHING = 20
URLS_PER_TRAINING_TASK = 25_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


@dataclass(frozen=True)
class UrlModel:
    """A GBT model and the suffix statistics it uses as features. `trees` is None unless both classes were seen."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing A-Z. Empty if there is no `://`."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def fit_url_model(
    labelled_urls: DataFrame,
    trees: int = 12,
    max_depth: int = 4,
    max_urls: int = 100_000,
    seed: int = 0,
) -> UrlModel:
    """Train a URL classifier on rows with a `url` and a `blocked` label.

    At most `max_urls` distinct labelled URLs are sampled by hash from the full input, which also bounds the size
    of the suffix table. Rows with a null URL or label are ignored. With only one class the model always predicts
    that class, and with no training data it allows everything.
    """
    valid_df = labelled_urls.select(
        "url", F.col("blocked").cast("int").cast("double").alias("label")
    ).dropna()
    (url_count,) = valid_df.agg(F.approx_count_distinct("url")).first()
    sample, metrics = materialize_with_metrics(
        sample_by_hash(valid_df, "url", url_count, max_urls, seed),
        urls=F.count("*"),
        block_rate=F.expr("coalesce(avg(label), 0)"),
    )
    smoothed_rate = (F.sum("label") + SUFFIX_SMOOTHING * metrics["block_rate"]) / (
        F.count("*") + SUFFIX_SMOOTHING
    )
    share = F.count("*") / max(metrics["urls"], 1)
    by_suffix = sample.groupBy(
        F.xxhash64(_host_suffix(url_host("url"))).alias("suffix")
    )
    suffix_stats = materialize(
        by_suffix.agg(smoothed_rate.alias("suffix_rate"), share.alias("suffix_share"))
    )
    model = UrlModel(None, suffix_stats, metrics["block_rate"])
    if metrics["block_rate"] in (0, 1):
        return model
    num_partitions = metrics["urls"] // URLS_PER_TRAINING_TASK + 1
    partitioned_df = sample.repartitionById(
        num_partitions, F.pmod(F.hash("url"), F.lit(num_partitions))
    ).sortWithinPartitions("url", "label")
    with cached(
        _with_features(partitioned_df, model).select("features", "label")
    ) as training_df:
        gbt_model = GBTClassifier(
            maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=seed
        ).fit(training_df)
    return UrlModel(gbt_model, model.suffixes, model.block_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's `host`, `path`, matching `rule`, model `block_score` and `verdict`.

    `rules` maps `host/path` to "allow" or "block". A rule matches its host and all subdomains if the URL's path
    starts with the rule's path. The longest matching rule takes precedence, with ties broken by the longer host.
    If no rule matches, `rule` is null and the URL is blocked when its score is at least `threshold`.

    A URL that is null or lacks `://` has an empty host and path, and is classified by the model. Long URLs are not
    truncated, duplicate rows are preserved, and empty input returns empty output. Input columns with the same names
    as the output columns are replaced.
    """
    if not set((rules or {}).values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict is '{ALLOW}' or '{BLOCK}'")
    records = pages.drop(*OUTPUT_COLUMNS).select(
        F.struct("*").alias("record"), F.coalesce(url_col, F.lit("")).alias("url")
    )
    features_df = _with_features(records, model)
    if model.trees is None:
        scored_df = features_df.withColumn("block_score", F.lit(model.block_rate))
    else:
        scored_df = model.trees.transform(features_df).withColumn(
            "block_score", vector_to_array(F.col("probability"))[1]
        )
    model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("fitting.verdict", model_verdict).alias("verdict")
    with_rule = scored_df.withColumn("fitting", _matching_rule(rules or {}))
    return with_rule.select(
        "record.*", "host", "path", "fitting.rule", "block_score", verdict
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _host_suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _matching_rule(rules: Mapping[str, str]) -> Column:
    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(slash + path)
        return F.when(
            is_match,
            F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")),
        )

    by_precedence = sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    )
    return F.coalesce(
        *map(match_rule, by_precedence),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _digit_ratio(text: Column) -> Column:
    return _count(text, "0123456789") / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string, in bits."""
    length = F.length(text)
    counts = F.transform(
        F.array_distinct(F.split(text, "")),
        lambda char: length - F.length(F.replace(text, char)),
    )
    weighted_sum = F.aggregate(
        counts, F.lit(0.0), lambda acc, count: acc + count * F.log2(count)
    )
    return F.when(length > 0, F.log2(length) - weighted_sum / length)


def _with_features(df: DataFrame, model: UrlModel) -> DataFrame:
    """Add `host`, `path` and the lexical `features` of `url`."""
    url, host, path, query = (F.col(name) for name in ("url", "host", "path", "query"))
    features = [
        *(F.length(part) for part in (url, host, path, query)),
        _count(host, "."),
        _count(host, "-_"),
        _count(path, "/"),
        _count(path, "-_"),
        _count(url, "%@~+"),
        *(_digit_ratio(part) for part in (url, host)),
        *(_entropy(part) for part in (url, host)),
        F.when(query != "", _count(query, "&") + 1),
        _count(query, "="),
        F.length(_host_suffix(host)),
        F.coalesce("suffix_rate", F.lit(model.block_rate)),
        F.col("suffix_share"),
    ]
    return (
        df.withColumns(
            {
                "host": url_host(url),
                "path": url_path(url),
                "query": _extract_url_part(url, 3),
            }
        )
        .withColumn("suffix", F.xxhash64(_host_suffix(host)))
        .join(F.broadcast(model.suffixes), "suffix", "left")
        .withColumn(
            "features",
            array_to_vector(
                F.array(*(F.coalesce(value, F.lit(0.0)) for value in features))
            ),
        )
    )
