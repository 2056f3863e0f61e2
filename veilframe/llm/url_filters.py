"""Classify URLs against an arbitrarily long list of allow and block rules, without a join.

A URL's candidate *keys* combine its host suffixes and path prefixes, limited to the lengths found in the rules.
One Bloom filter cascade, built over all keys in the corpus, identifies the keys that are rules. A second, built over
the rules, identifies the block rules. Together they take a few bytes per rule, so pages are classified map-side
and never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.columns import lower_ascii, named_struct
from veilframe.llm.bloom_cascade import (
    BloomCascade,
    build_cascade,
    fingerprint_matrix,
    fingerprints,
)
from veilframe.llm.expressions import (
    with_column_evaluated_once,
    unique_column_name,
    let,
    null_to_empty,
)
from veilframe.llm.staging import ensure_file_backed
from veilframe.llm.workers import ship_library

ALLOW, BLOCK = "allow", "block"
MAX_RULE_LENGTH = 2048

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, max_bytes: int = 128 << 20
) -> DataFrame:
    """Add host, path, rule and verdict columns for each `url`, replacing any existing columns with those names.

    The host follows the first `://` and is lowercased, and the path follows the host up to `?` or `#`. Both are
    empty if the URL is null or has no `://`. All rows are returned, and duplicate rows get identical results.

    Args:
        rules: rows of (host, path, verdict). A rule matches its host and all subdomains if its path is a prefix
            of the URL's path. A rule's path must be null, empty or start with a slash. The longest match takes
            precedence, with ties going to the longer host. A rule listed with both verdicts blocks.
        default: the verdict when no rule matches, in which case `rule` is null.
        max_bytes: size limit for each cascade, since it is sent to every executor.
    """
    pages = ensure_file_backed(pages)
    rules = _validate_rules(rules)
    rule_lengths = rules.agg(
        F.collect_set(F.size(F.split("host", "[.]"))), F.collect_set(F.length("path"))
    ).first()
    host = lower_ascii(F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 1))
    path = F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 2)
    keys = let(
        named_struct(labels=F.split(host, "[.]"), path=path),
        lambda url: _candidate_rule_keys(url, *rule_lengths),
    )

    rule_keys = rules.select(F.concat("host", "path").alias("key"), "verdict")
    rule_filter = build_cascade(
        rule_keys, pages.select(F.explode(keys).alias("key")), max_bytes
    )
    block_filter = build_cascade(
        rule_keys.filter(F.col("verdict") == BLOCK), rule_keys, max_bytes
    )

    ship_library(pages.sparkSession)
    match_udf = F.arrow_udf(
        lambda packed: _find_first_matching_rule(rule_filter, block_filter, packed),
        "at int, blocks boolean",
    )
    temp_col = unique_column_name(pages, "found")
    rule_match = F.col(temp_col)
    verdict = (
        F.when(rule_match["at"].isNull(), default)
        .when(rule_match["blocks"], BLOCK)
        .otherwise(ALLOW)
    )
    output_columns = {
        "host": host,
        "path": path,
        "rule": F.get(keys, rule_match["at"]),
        "verdict": verdict,
    }
    fingerprinted = with_column_evaluated_once(pages, fingerprints(keys), temp_col)
    return (
        fingerprinted.withColumn(temp_col, match_udf(temp_col))
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        lower_ascii(F.col("host")).alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    )
    is_valid = (
        F.col("host").rlike("^[^/?#]+$")
        & F.col("path").rlike("^(/|$)")
        & (F.length(F.concat("host", "path")) <= MAX_RULE_LENGTH)
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    if invalid_rule := rules.filter(~is_valid.eqNullSafe(True)).first():
        raise ValueError(f"this is not a usable rule: {invalid_rule}")
    return rules


def _candidate_rule_keys(
    url: Column, label_counts: list[int], path_lengths: list[int]
) -> Column:
    """Return the rule keys that could match the URL, highest precedence first."""
    labels, path = url["labels"], url["path"]
    counts = F.filter(
        F.lit(label_counts).cast("array<int>"), lambda count: count <= F.size(labels)
    )
    lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"), lambda length: length <= F.length(path)
    )

    def build_candidate(host: Column, length: Column) -> Column:
        return named_struct(
            whole=F.length(host) + length,
            host=F.length(host),
            key=F.concat(host, F.left(path, length)),
        )

    hosts = F.transform(
        counts, lambda count: F.array_join(F.slice(labels, -count, count), ".")
    )
    candidates = F.transform(
        hosts,
        lambda host: F.transform(lengths, lambda length: build_candidate(host, length)),
    )
    return F.sort_array(F.flatten(candidates), asc=False)["key"]


def _find_first_matching_rule(
    rule_filter: BloomCascade, block_filter: BloomCascade, packed: pa.Array
) -> pa.Array:
    """Return the index of each URL's first key that matches a rule (null if none), and whether that rule blocks."""
    keys, offsets = fingerprint_matrix(packed)
    hits = np.append(np.flatnonzero(rule_filter.contains(keys)), len(keys))
    first_hits = hits[np.searchsorted(hits, offsets[:-1])]
    has_rule = first_hits < offsets[1:]
    is_blocked = np.zeros(len(packed), bool)
    is_blocked[has_rule] = block_filter.contains(keys[first_hits[has_rule]])
    return pa.StructArray.from_arrays(
        [pa.array(first_hits - offsets[:-1], pa.int32(), ~has_rule), is_blocked],
        ["at", "blocks"],
    )
