"""Small test corpora and shared brute-force reference implementations."""

import os
import random
import re
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import Verifier, create_df
from veilframe.llm.tokenizing import TokenizerFile, resolve_tokenizer_path

# Synthetic edge cases that commonly break text processing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words ",
    "It's a test, isn't it. No...x.y,z",
    "no break here\x1c or\x85 here　 é ́x",
    "ΟΔΟΣ İstanbul да  漢字かな 😀🧪 \U0010ffff",
    "nul\x00byte a  <|endoftext|> b<s> <unk> <0x41>",
    "line\r\nline\r\n\n\nline\n",
    "x" * 5000,
]


def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def read_sample_rows(table_name, *columns):
    arrow_table = pq.read_table(
        f"{sample_dir()}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def query_sample_tables(sql):
    """Run a DuckDB query against the sample tables and return the rows as a multiset."""
    return Counter(Verifier(None, sample_dir()).rows(sql))


def create_documents_df(spark, rows):
    return create_df(spark, "doc_id long, text string", *rows)


def with_clashing_columns(df, *names):
    """Add the given columns and one with a dotted name, each containing its own name as a literal."""
    return df.withColumns({name: F.lit(name) for name in (*names, "a.b")})


def measure_shuffle_bytes(df):
    """Execute the DataFrame and return the total bytes shuffled by its final physical plan."""

    def sum_shuffle_bytes(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, length, vocabulary=5000):
    """Generate a reproducible list of synthetic words."""
    rng = random.Random(seed)
    return [
        "".join("bdfgaeiouy"[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(length)
    ]


@cache
def tokenizer_file(name):
    return TokenizerFile.read(resolve_tokenizer_path(name))


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def reference_token_ids(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def bytes_to_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}
