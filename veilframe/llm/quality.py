"""Evaluate document quality with two fixed base rules and a decision list learned from labelled documents.

Evaluation is a single projection of built-in functions: no shuffle, no join and no Python on the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.columns import named_struct
from veilframe.llm.decision_lists import DecisionList, learn_decision_list
from veilframe.llm.expressions import (
    WORD_PATTERN,
    let,
    null_to_empty,
    with_struct_fields,
    split_words,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Characters that are common in markup, menus and spam but rare in prose.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, **options
) -> DecisionList:
    """Learn rules from (doc_id, quality) labels to reject the documents with `quality` 0 that pass the base rules.

    Label rows containing a null are ignored, and a document with several labels takes the lowest. Without
    valid labels the decision list is empty and rejects nothing.

    Args:
        max_examples: The maximum number of training documents, sampled by a hash of doc_id. It bounds
            both the ids that are broadcast and the statistics that are collected.
        options: Keyword arguments passed to `learn_decision_list`.
    """
    sample_key = F.xxhash64(F.col("doc_id").cast("long"))
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).dropna()
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(sample_key)
        .limit(max_examples)
    )
    labelled = with_struct_fields(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"),
        text_counts("text"),
    )
    counts = F.struct(*_COUNT_COLUMNS)
    features = labelled.filter(~_fails_base_rules(counts)).select(
        "doc_id", "quality", _ratio_features(counts).alias("values")
    )
    rows = (
        features.distinct().orderBy(sample_key, "values").limit(max_examples).collect()
    )
    dtype = [(name, float) for name in features.schema["values"].dataType.names]
    examples = np.array([tuple(row["values"]) for row in rows], dtype)
    return learn_decision_list(
        examples, np.array([row.quality == 0 for row in rows], bool), **options
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `text_counts` and verdict columns, replacing any existing columns with the same names.

    The verdict columns are `base_failed` (under `MIN_WORDS` words, or over `MAX_REPEATED_PERCENT` percent repeated),
    `rejected_by` (the first matching learned rule, or null) and `kept` (neither applies). Each row is evaluated
    independently on its full text, so duplicate rows get the same result. Null or empty text has no words and fails.
    """
    return with_struct_fields(docs, _quality_verdict(rules))


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with their columns unchanged."""
    return docs.filter(_quality_verdict(rules)["kept"])


def text_counts(text: Column | str) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null text.

    The fields are n_words, word_chars (code points in words), n_symbols, n_lines (lines with a word), n_dup_lines
    (duplicates of an earlier line), n_repeat_words (words covered by a repeated trigram), n_letters and n_capitals.
    """
    text = null_to_empty(text)

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars(SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": count_chars(r"\p{L}"),
            "n_capitals": count_chars(r"\p{Lu}"),
        }
        return F.struct(
            *[values[name].cast("long").alias(name) for name in _COUNT_COLUMNS]
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting by 64-bit hash to make duplicates adjacent."""

    def hash_ngram(_word: Column, start: Column) -> Column:
        return named_struct(
            hash=F.xxhash64(*[words[start + i] for i in range(REPEAT_WINDOW)]), at=start
        )

    def count_covered_words(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                F.get(ngrams, index - 1)["hash"], F.get(ngrams, index + 1)["hash"]
            )

        starts = F.filter(ngrams, is_repeated)["at"]
        positions = F.transform(
            starts, lambda start: F.array(*[start + i for i in range(REPEAT_WINDOW)])
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    return let(F.sort_array(F.transform(start_words, hash_ngram)), count_covered_words)


def _ratio_features(counts: Column) -> Column:
    """Build the features for learned rules. All are ratios, so no rule depends on the length of the training texts."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return named_struct(
        symbols_per_word=ratio("n_symbols", "n_words"),
        capital_share=ratio("n_capitals", "n_letters"),
        repeated_word_share=ratio("n_repeat_words", "n_words"),
        repeated_line_share=ratio("n_dup_lines", "n_lines"),
        letter_share=ratio("n_letters", "word_chars"),
        mean_word_length=ratio("word_chars", "n_words"),
        words_per_line=ratio("n_words", "n_lines"),
    )


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _quality_verdict(rules: DecisionList) -> Column:
    def apply_rules(counts: Column) -> Column:
        base_failed = _fails_base_rules(counts)
        matched_rule = let(_ratio_features(counts), rules.first_match)
        verdict = {
            "base_failed": base_failed,
            "rejected_by": matched_rule,
            "kept": ~base_failed & matched_rule.isNull(),
        }
        return named_struct(
            **{name: counts[name] for name in _COUNT_COLUMNS}, **verdict
        )

    return let(text_counts("text"), apply_rules)
