import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    query_sample_tables,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import row_multiset, executed_plan, create_df
from veilframe.llm.bloom_cascade import build_cascade, fingerprint_matrix, fingerprints
from veilframe.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from veilframe.llm.url_filters import classify_urls

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "HTTP://WWW.Example.COM/en/A",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://a.www.example.com/en/?x=http://net/es/",
    "http://example.com?/en/",
    "http://example.com:80/en/",
    "http://É.net/fr/#/x",
    "http://.net/es/\n",
    "http://net./es/",
    "http://" + "a." * 3000 + "net/fr/" + "b" * 50_000,
]


def brute_force(page_id, url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            host_suffix + path_prefix,
            verdict,
        )
        for host_suffix, path_prefix, verdict in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_sample_and_edge_case_urls_match_brute_force(spark, tmp_path):
    rows = read_sample_rows("pages", "page_id", "url") + [
        (None, url) for url in EDGE_CASE_URLS * 2
    ]
    create_df(spark, PAGES, *rows).write.parquet(f"{tmp_path}/pages.parquet")
    classified_df = url_verdicts(spark, str(tmp_path))
    assert classified_df.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert row_multiset(classified_df) == Counter(
        brute_force(*row, URL_RULES) for row in rows
    )
    assert row_multiset(classified_df.dropna(subset="page_id")) == query_sample_tables(
        URL_VERDICTS_SQL
    )
    assert not re.search("Join|Exchange", executed_plan(classified_df))


def test_tied_and_conflicting_rules_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        return ".".join(rng.choices("abcd", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=3)
        )

    host_path_pairs = [generate_host_and_path() for _ in range(300)]
    rules = [
        (host, path[: rng.randint(0, 4)], rng.choice(["allow", "block"]))
        for host, path in host_path_pairs
    ]
    rows = [
        (page_id, "https://" + "".join(generate_host_and_path()))
        for page_id in range(2000)
    ]
    pages_df = with_clashing_columns(
        create_df(spark, PAGES, *rows), "host", "Verdict", "key", "_found"
    )
    classified_df = classify_urls(pages_df, create_df(spark, RULES, *rules)).filter(
        "_found = '_found'"
    )
    expected = Counter(brute_force(*row, rules) for row in rows)
    assert (
        row_multiset(classified_df.select("page_id", "host", "path", "rule", "verdict"))
        == expected
    )


def test_multilevel_bloom_cascade_is_exact_over_universe_and_compact(spark):
    universe_df = spark.range(100_000).selectExpr("id", "string(id) AS key")
    cascade = build_cascade(
        universe_df.filter("id % 20 = 0"), universe_df, max_bytes=1 << 20
    )
    keys = universe_df.select("id", fingerprints(F.array("key"))).toArrow()
    assert (
        cascade.contains(fingerprint_matrix(keys[1].combine_chunks())[0])
        == (keys[0].to_numpy() % 20 == 0)
    ).all()
    assert len(cascade.levels) > 3 and cascade.nbytes < 3 * 5000
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(universe_df, universe_df, max_bytes=100)


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    page_df = create_df(spark, PAGES, (1, "http://a.net/es/"))
    assert (
        classify_urls(page_df.limit(0), create_df(spark, RULES, URL_RULES[0])).collect()
        == []
    )
    assert classify_urls(page_df, create_df(spark, RULES), default="block").first()[
        -2:
    ] == (None, "block")
    with pytest.raises(ValueError, match="usable rule"):
        classify_urls(page_df, create_df(spark, RULES, (None, "/", "block")))
