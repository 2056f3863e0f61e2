import re
import uuid
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.types import StructType

from tests.support import row_multiset, column, create_df, settings, list_stored_files
from veilframe import Masker, Policy, PolicyError, Rule
from veilframe.jobs.releases import (
    backfill_year,
    publish_by_year,
    publish_live_view,
    publish_with_lineage,
    unpublish,
)
from veilframe.sources.delimited import (
    Dialect,
    read_delimited,
    read_delimited_with_rejects,
    write_delimited,
)
from veilframe.sources.folders import new_temp_path
from veilframe.sources.store import FOLDER

CODES_POLICY = Policy({"t": {"id": Rule.keep(), "code": Rule.pseudonym("char(12)")}})


def create_populated_masker(site, df):
    masker = Masker(CODES_POLICY, site.vault)
    masker.extend_maps({"t": df})
    return masker


def test_lineage_matches_published_values_but_is_not_published(spark, site):
    masker = Masker(Policy({"t": {"id": Rule.random("bigint")}}))
    lineage_df = publish_with_lineage(
        masker, {"t": spark.range(20)}, "t", site.release, carry={"source_id": "id"}
    )
    assert row_multiset(site.release.read("vw_t_Anonymized")) == row_multiset(
        lineage_df.drop("source_id")
    )


def test_backfill_overwrites_one_year_and_is_idempotent(spark, site):
    timestamps = [datetime(2022, 12, 31, 23, 59), datetime(2023, 1, 1), None] * 2
    source_df = create_df(
        spark,
        "id int, code string, at timestamp_ntz",
        *zip(range(6), "aaabab", timestamps)
    )
    initial_df = source_df.filter("id < 3")
    for _ in range(2):
        publish_by_year(
            create_populated_masker(site, initial_df),
            {"t": initial_df},
            "t",
            site.release,
            "at",
            reveal_year=True,
        )
    other_partition_files = {
        path for path in list_stored_files(site.release) if "=2023" not in str(path)
    }

    for _ in range(2):
        published_df = backfill_year(
            Masker(CODES_POLICY, site.vault),
            {"t": source_df},
            "t",
            site.release,
            "at",
            2023,
        )
    assert published_df.columns == ["id", "code"]
    partitions_df = site.release.read_with_layout("vw_t_Anonymized").select(
        "id", FOLDER
    )
    assert row_multiset(partitions_df) == {
        (0, 2022): 1,
        (1, 2023): 1,
        (2, None): 1,
        (4, 2023): 1,
    }
    assert len(set(column(published_df, "code"))) == 1
    assert len(other_partition_files) == 2 and other_partition_files < set(
        list_stored_files(site.release)
    )

    remaining_df = backfill_year(
        Masker(CODES_POLICY, site.vault),
        {"t": source_df.dropna()},
        "t",
        site.release,
        "at",
        None,
    )
    assert sorted(column(remaining_df, "id")) == [0, 1, 4]


def test_backfill_rejects_non_persisted_permutation(spark, site):
    masker = Masker(Policy({"t": {"id": Rule.from_set()}}), site.vault)
    with pytest.raises(PolicyError, match="stored permutation"):
        backfill_year(masker, {"t": spark.range(1)}, "t", site.release, "at", 2023)


def test_partitioning_by_masked_date_requires_reveal_year(spark, site):
    with pytest.raises(PolicyError, match="reveal the year"):
        publish_by_year(
            Masker(CODES_POLICY, site.vault),
            {"t": spark.range(1)},
            "t",
            site.release,
            "at",
        )


def test_live_view_reflects_source_and_map_updates_across_sessions(spark, site):
    site.vault.append("source", create_df(spark, "id int, code string", (1, "a")))
    masker = create_populated_masker(site, site.vault.read("source"))
    view = publish_live_view(
        masker, {"t": site.vault.qualified("source")}, "t", site.release
    )
    (pseudonym,) = column(spark.newSession().table(view), "code")

    site.vault.append(
        "source", create_df(spark, "id int, code string", (2, "a"), (3, "b"))
    )
    assert set(row_multiset(spark.newSession().table(view))) == {
        (1, pseudonym),
        (2, pseudonym),
        (3, None),
    }
    create_populated_masker(site, site.vault.read("source"))
    assert (
        spark.table(view).filter("code IS NULL").isEmpty()
        and list_stored_files(site.release) == []
    )

    unpublish("t", site.release)
    assert not spark.catalog.tableExists(view) and len(site.vault.names()) == 3


@pytest.mark.parametrize(
    "dialect",
    [Dialect(), Dialect("\r\n", splittable=True)],
    ids=["quoted", "splittable"],
)
def test_special_characters_round_trip_through_delimited_files(spark, dialect):
    characters = '\t\n\r"\\ #Nn\x00﻿😀'
    values = [
        None,
        *[
            "".join(chars)
            for length in range(5)
            for chars in product(characters, repeat=length)
        ],
    ]
    rows = [
        row
        for value in values
        for row in ((value, value), (value, None), (None, value))
    ]
    source_df = create_df(spark, "first string, last string", *rows)
    output_dir = new_temp_path(spark, "test")
    write_delimited(source_df.coalesce(1), output_dir, dialect)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        result_df = read_delimited(spark, output_dir, source_df.schema, dialect)
        assert row_multiset(result_df) == row_multiset(source_df)
        assert (
            len(row_multiset(result_df.selectExpr("spark_partition_id()"))) > 1
        ) == dialect.splittable


@pytest.mark.parametrize("splittable", [False, True])
def test_reads_crlf_file_and_rejects_decimal_comma(spark, tmp_path, splittable):
    (tmp_path / "part.tsv").write_bytes(b"price\tnote\r\n2.5\ta\r\n2,5\tb\r\n")
    schema = StructType.fromDDL("price decimal(9,4), note string")
    valid_df, rejected_df = read_delimited_with_rejects(
        spark, str(tmp_path), schema, Dialect("\r\n", splittable)
    )
    assert row_multiset(valid_df) == {(Decimal("2.5"), "a"): 1} and row_multiset(
        rejected_df
    ) == {("2,5\tb",): 1}
