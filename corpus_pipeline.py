"""Turn raw documents into a packing plan for pre-training: filter, deduplicate, pseudonymize and pack them.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve the `documents` schema and update `n_chars` when the text changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.llm.expressions import WORD_PATTERN
from veilframe.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from veilframe.llm.line_chunks import remove_repeated_chunks
from veilframe.llm.pii import pseudonymize
from veilframe.llm.quality import filter_by_quality, learn_quality_rules
from veilframe.llm.queries import build_packing_plan, get_session_secret, table
from veilframe.llm.staging import stores_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using the fixed rules and those learned from `labels`. Null and empty texts are dropped."""
    return filter_by_quality(
        docs, learn_quality_rules(docs, table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, keeping the first occurrence, and drop documents left with no words.

    Unmodified documents are always kept, even if their text is null or empty.
    """
    deduped_df = remove_repeated_chunks(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    is_changed = F.col("n_removed") > 0
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_changed, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter(~is_changed | F.col("text").rlike(WORD_PATTERN))
    return filtered_df.select(*[expr.alias(name) for name, expr in columns.items()])


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group and one copy of duplicate rows. Texts with no words are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def pseudonymize_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms of the same length, preserving all rows and null values."""
    return pseudonymize(docs, get_session_secret(spark), kinds_column=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its position in a 4096-token sequence. Null text is treated as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("pii", pseudonymize_texts),
    ("packing", pack_sequences),
]


@stores_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for _name, stage in STAGES:
        docs = stores_result(stage)(spark, docs, sf_dir)
    return docs
