import os
import subprocess
import sys
import uuid
from contextlib import closing
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import veilframe
from veilframe.cli import main

POLICY = """table|column|type|nullable|strategy|default
shop.people|id|bigint|NOT NULL|RandomPseudonymFromSet|
shop.people|name|nvarchar(8)|NOT NULL|RandomPseudonymPerTable|
shop.people|Joined|datetime|NULL|None|
shop.gift_cards|code|char(16)|NULL|Omit|
"""
REFERENCES = "child table|child column|parent table|parent column\n"


def write_people(directory, names):
    table = pa.table(
        {
            "id": range(len(names)),
            "name": names,
            "Joined": [datetime(2024, 1, 1)] * len(names),
        }
    )
    pq.write_table(table, directory / "shop_people.parquet")


@pytest.fixture
def source_options(tmp_path):
    (tmp_path / "config").mkdir()
    (tmp_path / "config/policy.tsv").write_text(POLICY.replace("|", "\t"))
    (tmp_path / "config/references.tsv").write_text(REFERENCES.replace("|", "\t"))
    write_people(tmp_path, ["Ann", "Bo"])
    return [
        f"--source={tmp_path}/{{schema}}_{{table}}.parquet",
        f"--policy={tmp_path}/config/policy.tsv",
        f"--references={tmp_path}/config/references.tsv",
    ]


def test_check_reports_findings(spark, tmp_path, source_options, capsys):
    assert main(["check", *source_options]) == 0
    write_people(tmp_path, ["Bartholomew", None])
    assert main(["check", *source_options]) == 1
    findings = [line.partition(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert findings == ["nulls in a required column", "values too long"]


def test_install_rejects_invalid_policy(spark, tmp_path, source_options, capsys):
    (tmp_path / "config/policy.tsv").write_text(
        POLICY.replace("None", "Keep").replace("|", "\t")
    )
    assert main(["install", "--site=refused", *source_options]) == 2
    assert "policy.tsv line 4: unknown_strategy" in capsys.readouterr().err
    assert not spark.catalog.databaseExists("refused_vault")


def test_install_forget_and_teardown(spark, source_options, capsys):
    for command in (
        ["install", *source_options],
        ["forget", *source_options],
        ["teardown"],
    ):
        assert main([*command, "--site=from_shell"]) == 0
    assert capsys.readouterr().out.splitlines() == [
        "published shop.people as vw_shop_people_Anonymized",
        "removed map nvarchar_8_RandomPseudonymPerTableMap",
        "removed map shop_people_id_RandomPseudonymFromSetMap",
        "removed view vw_shop_people_Anonymized",
    ]


@pytest.mark.parametrize(
    ("command", "file", "line", "absent"),
    [
        (
            "install",
            "policy",
            "shop.gift_cards|code|char(16)|NULL|Random|",
            "shop.gift_cards",
        ),
        ("install", "references", "shop.people|id|shop.parties|id", "shop.parties.id"),
        (
            "forget",
            "policy",
            "shop.gift_cards|code|char(16)|NULL|RandomPseudonym|",
            "shop.gift_cards",
        ),
        (
            "forget",
            "policy",
            "shop.people|nickname|char(16)|NULL|RandomPseudonym|",
            "shop.people.nickname",
        ),
    ],
)
def test_missing_source_aborts_before_any_write(
    spark, tmp_path, source_options, capsys, command, file, line, absent
):
    with (tmp_path / f"config/{file}.tsv").open("a") as config_file:
        config_file.write(line.replace("|", "\t"))
    assert main([command, "--site=incomplete", *source_options]) == 2
    assert absent in capsys.readouterr().err and not spark.catalog.databaseExists(
        "incomplete_vault"
    )


def test_live_views_with_one_mapping_per_table(spark, tmp_path, source_options):
    spark.sql("CREATE DATABASE shop")
    spark.read.parquet(str(tmp_path / "shop_people.parquet")).write.saveAsTable(
        "shop.people"
    )
    assert (
        main(["install", "--site=live", "--live", "--whole-table", *source_options[1:]])
        == 0
    )
    spark.sql("INSERT INTO shop.people VALUES (1, 'Ann', NULL)")
    assert (
        spark.table("live_release.vw_shop_people_Anonymized")
        .dropna(subset=["id", "name"])
        .count()
        == 3
    )
    assert (
        spark.table("live_vault.nvarchar_8_RandomPseudonymPerTableMap")
        .first()
        .columnname
        == "_all_"
    )


def test_jdbc_source_provides_rows_and_column_defaults(
    spark, tmp_path, source_options, capsys
):
    # Derby runs embedded, so no database server is needed.
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        columns = """"id" BIGINT, "name" VARCHAR(8), "note" VARCHAR(9) DEFAULT 'none'"""
        connection.createStatement().execute(f"CREATE TABLE shop.people ({columns})")
        connection.createStatement().execute(
            "INSERT INTO shop.people VALUES (1, 'Ann', 'a'), (2, 'Bo', 'b')"
        )

    def install_with_rule(policy_line, site):
        (tmp_path / "config/policy.tsv").write_text(
            (POLICY + policy_line).replace("|", "\t")
        )
        return main(
            ["install", f"--site={site}", f"--source={url}", *source_options[1:]]
        )

    assert (
        install_with_rule(
            "shop.people|note|varchar(9)|NULL|Default value|", "relational"
        )
        == 0
    )
    rows = spark.table("relational_release.vw_shop_people_Anonymized").collect()
    assert sorted((row.id, len(row.name), row.note) for row in rows) == [
        (1, 8, "none"),
        (2, 8, "none"),
    ]

    assert (
        install_with_rule("shop.gift_cards|code|char(16)|NULL|Random|", "lacking") == 2
    )
    assert (
        "shop.gift_cards" in capsys.readouterr().err
        and not spark.catalog.databaseExists("lacking_vault")
    )


def test_pseudonyms_persist_across_processes(tmp_path, source_options):
    """The two processes share only the site files and Spark's embedded metastore in the working directory."""

    def install_in_new_process():
        command = [
            sys.executable,
            "-m",
            "veilframe",
            "install",
            "--site=shop",
            f"--location={tmp_path}/site",
        ]
        environment = os.environ | {
            "PYTHONPATH": str(Path(veilframe.__file__).parent.parent)
        }
        subprocess.run(
            [*command, source_options[0]],
            cwd=tmp_path,
            env=environment,
            check=True,
            timeout=300,
        )
        files = (tmp_path / "site/release").rglob("*.parquet")
        return {
            (row["id"], row["name"])
            for path in files
            for row in pq.read_table(path).to_pylist()
        }

    first_run = install_in_new_process()
    write_people(tmp_path, ["Ann", "Bo", "Cy"])
    second_run = install_in_new_process()
    assert len(first_run) == 2 and len(second_run) == 3 and first_run < second_run
