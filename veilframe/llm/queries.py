"""Predefined corpus jobs. Each takes a SparkSession and a directory containing one `<table>.parquet` per table.

Jobs that can be expressed in SQL are followed by the equivalent DuckDB query.
"""

from __future__ import annotations

import logging
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.frames import create_local_df
from veilframe.functions.seeds import Secret
from veilframe.llm.embedding_dedup import link_embeddings
from veilframe.llm.expressions import WORD_PATTERN, split_words
from veilframe.llm.jaccard_join import SimilarityConfig, jaccard_components
from veilframe.llm.line_chunks import remove_repeated_chunks
from veilframe.llm.packing import (
    SequenceLimits,
    conversations_as_examples,
    tokenize_and_split_examples,
    documents_as_examples,
    pack,
)
from veilframe.llm.pii import pseudonymize
from veilframe.llm.quality import evaluate_quality, learn_quality_rules
from veilframe.llm.sentence_pieces import SentencePieceModel, encode_pieces
from veilframe.llm.substring_dedup import remove_repeated_passages
from veilframe.llm.token_files import read_token_files, write_token_files
from veilframe.llm.tokenizing import TokenizerFile, resolve_tokenizer_path
from veilframe.llm.url_filters import ALLOW, BLOCK, classify_urls
from veilframe.sources.folders import new_temp_path

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.veilframe.pii.secret"
_SAMPLE_SECRET = "for sample data only"
_TO_LOWER = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

# URL filter rules for the sample crawl, as (host, path, verdict).
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_session_secret(spark: SparkSession) -> Secret:
    """Return the secret in `SECRET_CONFIG_KEY`, or a public fallback that lets anyone reverse the pseudonyms."""
    value = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not value:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", SECRET_CONFIG_KEY
        )
    return Secret(value or _SAMPLE_SECRET)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign document segments to 4096-token sequences, replacing each segment's token ids with a checksum."""
    tokenizer = TokenizerFile.read(resolve_tokenizer_path("word_bpe_49k.json"))
    segments = tokenize_and_split_examples(
        documents_as_examples(docs), tokenizer, end_id=2
    ).select(
        F.col("example_id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "loss_tokens",
    )
    return pack(segments).drop("loss_tokens")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the packing of all documents into 4096-token sequences with little padding, one row per segment."""
    return build_packing_plan(table(spark, data_dir, "documents"))


def pack_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan fine-tuning sequences of 4096 tokens, with at most 8 conversations and 2560 assistant tokens in each."""
    limits = SequenceLimits(tokens=4096, segments=8, loss_tokens=2560)
    tokenizer = TokenizerFile.read(
        resolve_tokenizer_path("byte_bpe_50k.json"), special_tokens_as_text=True
    )
    examples = conversations_as_examples(table(spark, data_dir, "conversations"))
    segments = tokenize_and_split_examples(
        examples, tokenizer, tokenizer.id_limit() - 1, limits
    )
    metadata = segments.withColumn("ids_crc32", F.crc32("ids")).drop("ids", "loss_mask")
    return pack(metadata.withColumnRenamed("example_id", "conv_id"), limits)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = SentencePieceModel.read(resolve_tokenizer_path("piece_bpe_32k.model"))
    encoded = encode_pieces(
        table(spark, data_dir, "documents").select("doc_id", "text"), model, verify=True
    )
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "round_trips"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and allow/block verdict."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(
        table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_TO_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those whose 4-word shingle sets have Jaccard similarity >= 0.85."""
    return jaccard_components(
        table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, threshold=0.85),
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_TO_LOWER}), '{WORD_PATTERN}') AS words FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[start:start + 3], ' ') FOR start IN generate_series(1, greatest(len(words) - 3, 1))
        IF len(words) > 0
    ]) AS shingles
    FROM texts
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, one) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, len(shingles) AS n_shingles, min(one) AS component_id FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus, and report each document's removed spans."""
    return remove_repeated_chunks(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )


def bit_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to bit-packed token files, read them back, and return each one's offset and checksum."""
    output_dir = new_temp_path(spark, "tokens")
    tokenizer = TokenizerFile.read(resolve_tokenizer_path("byte_bpe_50k.json"))
    write_token_files(
        table(spark, data_dir, "documents"), output_dir, tokenizer, end_id=0
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, and report the types and number of values replaced."""
    masked = pseudonymize(
        table(spark, data_dir, "documents").select("doc_id", "text"),
        get_session_secret(spark),
    )
    return masked.withColumn("n_replaced", F.size("pii_kinds").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and those learned from `labels`."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count (cosine >= 0.9), its cluster, and whether it is the representative."""
    return link_embeddings(table(spark, data_dir, "embeddings"), cosine=0.9)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a previously seen 20-gram, and hash the remaining words."""
    cleaned = remove_repeated_passages(
        table(spark, data_dir, "documents").select("doc_id", "text"), min_words=20
    )
    return cleaned.withColumn("kept", split_words("text")).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS run_words FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT *, run_words = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_repeat FROM runs
),
fates AS (SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN fates USING (doc_id) GROUP BY doc_id
"""
