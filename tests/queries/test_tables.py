"""Test jobs that mask and publish whole tables against their source tables."""

from pathlib import Path

import duckdb
import pytest

from tests.queries.phrases import (
    ENTITY,
    LINE,
    LINES_JOIN,
    ORDER,
    ORDERS_JOIN,
    RUN_TIME,
    below,
    random_text_predicate,
)
from tests.support import executed_plan, create_df, on_both_plans, settings
from veilframe.queries import checks, plain_strategies, releases, tables
from veilframe.queries.retail import SOURCE_TABLES
from veilframe.queries.sql_fragments import build_config_ctes
from veilframe.sources.tables import without_schema


def source_join_sql(table, join_key=ENTITY):
    return f"result r JOIN {table} s ON s.{join_key} = r.source_id"


def assert_columns_permuted(db, relation, table, *columns):
    for col_name in columns:
        db.assert_permuted(
            f"s.{col_name}",
            f"r.{col_name}",
            relation,
            f"SELECT {col_name} FROM {table}",
        )


def assert_consistent_pseudonyms(db, relation, *columns):
    for col_name in columns:
        db.assert_consistent(f"s.{col_name}", f"r.{col_name}", relation)


def assert_only_complete_rows_kept(db, table, key_col, *mapped_cols):
    not_null_filter = " AND ".join(
        f"{col_name} IS NOT NULL" for col_name in (key_col, *mapped_cols)
    )
    db.assert_same(
        "SELECT source_id FROM result",
        f"SELECT {key_col} FROM {table} WHERE {not_null_filter}",
    )


def test_one_strategy_per_column(db):
    assert "sales_last_year" not in db.run(tables.anonymize_table).columns
    assert_only_complete_rows_kept(db, "sales_persons", ENTITY)
    assert_columns_permuted(
        db, source_join_sql("sales_persons"), "sales_persons", ENTITY, "territory_id"
    )
    assert_consistent_pseudonyms(
        db, source_join_sql("sales_persons"), "commission_pct", "sales_ytd"
    )
    db.assert_all(f"sales_quota IS NULL AND {below(bonus=1e11)}")


def test_anonymizes_employees(db):
    db.run(tables.anonymize_employees)
    assert_only_complete_rows_kept(
        db,
        "employees",
        ENTITY,
        "marital_status",
        "gender",
        "salaried_flag",
        "sick_leave_hours",
    )
    assert_columns_permuted(
        db, source_join_sql("employees"), "employees", "marital_status", "gender"
    )
    assert_consistent_pseudonyms(
        db, source_join_sql("employees"), "salaried_flag", "sick_leave_hours"
    )
    db.assert_all(
        f"organization_level IS NULL AND modified_date = {RUN_TIME} AND year(birth_date) >= 2000"
    )
    db.assert_all(
        below(business_entity_id=1e13, vacation_hours=1e4, sick_leave_hours=1e4)
    )
    db.assert_unique("rowguid")


def test_anonymizes_shifts(db):
    db.run(tables.anonymize_shifts)
    assert_only_complete_rows_kept(db, "shifts", "shift_id", "shift_name", "start_time")
    assert_columns_permuted(
        db, source_join_sql("shifts", "shift_id"), "shifts", "shift_id", "shift_name"
    )
    assert_consistent_pseudonyms(
        db, source_join_sql("shifts", "shift_id"), "start_time"
    )
    db.assert_all("end_time = '14:45:10' AND start_time::TIME::VARCHAR = start_time")


def test_anonymizes_special_offers(db):
    db.run(tables.anonymize_special_offers)
    join_sql = source_join_sql("special_offers", "special_offer_id")
    mapped_cols = ["discount_pct", "start_date", "category", "min_qty"]
    assert_only_complete_rows_kept(
        db, "special_offers", "special_offer_id", *mapped_cols
    )
    assert_consistent_pseudonyms(db, join_sql, *mapped_cols[:2])
    assert_columns_permuted(db, join_sql, "special_offers", *mapped_cols[2:])
    db.assert_all(
        f"max_qty IS NULL AND year(start_date) < 2020 AND {below(special_offer_id=1e13, discount_pct=1e5)}"
    )


def test_anonymizes_stores(db):
    db.run(tables.anonymize_stores)
    parent_domains = {
        ENTITY: f"SELECT {ENTITY} FROM business_entities",
        "sales_person_id": f"SELECT {ENTITY} FROM sales_persons",
    }
    valid_fk_filter = " AND ".join(
        f"{col_name} IN ({domain_sql})"
        for col_name, domain_sql in parent_domains.items()
    )
    db.assert_same(
        "SELECT source_id, modified_date FROM result",
        f"SELECT {ENTITY}, modified_date FROM stores WHERE {valid_fk_filter}",
    )
    for col_name, domain_sql in parent_domains.items():
        db.assert_permuted(
            f"s.{col_name}", f"r.{col_name}", source_join_sql("stores"), domain_sql
        )
    db.assert_all(random_text_predicate(store_name=50))


def test_anonymizes_persons(db):
    db.run(tables.anonymize_persons)
    db.assert_same(
        "SELECT source_id, person_type, title, email_promotion FROM result",
        f"SELECT {ENTITY}, person_type, NULL, 0 FROM persons",
    )
    name_pairs_sql = "SELECT unnest([s.first_name, s.middle_name]) x, unnest([r.first_name, r.middle_name]) y"
    db.assert_one_to_one(
        "x", "y", f"({name_pairs_sql} FROM {source_join_sql('persons')})"
    )
    assert_columns_permuted(db, source_join_sql("persons"), "persons", "last_name")
    db.assert_all(
        f"{random_text_predicate(phone_number=25)} AND name_style IS NOT NULL"
    )


@on_both_plans
def test_anonymizes_order_headers(db):
    db.run(tables.anonymize_order_headers)
    db.assert_keeps(f"{ORDER}, order_date", "order_headers")
    assert_consistent_pseudonyms(db, ORDERS_JOIN, "due_date", "account_number")
    db.assert_permuted(
        "s.customer_id", "r.customer_id", ORDERS_JOIN, f"SELECT {ENTITY} FROM persons"
    )
    db.assert_permuted(
        "s.store_id", "r.store_id", ORDERS_JOIN, f"SELECT {ENTITY} FROM stores"
    )
    db.assert_all(
        f"order_comment IS NULL AND freight = 0 AND {random_text_predicate(card_approval_code=15)}"
    )


@on_both_plans
def test_anonymizes_order_details(db):
    db.run(tables.anonymize_order_details)
    db.assert_keeps(f"{LINE}, order_qty", "order_details")
    assert_consistent_pseudonyms(db, LINES_JOIN, "carrier_tracking_number")
    assert_columns_permuted(db, LINES_JOIN, "order_details", "product_id", "line_total")
    parent_tables = {
        "sales_order_id": "order_headers",
        "special_offer_id": "special_offers",
    }
    for col_name, parent_table in parent_tables.items():
        db.assert_permuted(
            f"s.{col_name}",
            f"r.{col_name}",
            LINES_JOIN,
            f"SELECT {col_name} FROM {parent_table}",
        )
    unmatched_count_expr = " + ".join(
        f"(s.{col_name} IS NOT NULL AND r.{col_name} IS NULL)::INT"
        for col_name in parent_tables
    )
    db.assert_all(f"unmatched = {unmatched_count_expr}", LINES_JOIN)


@on_both_plans
def test_anonymizes_document_files(db):
    db.run(tables.anonymize_document_files)
    content_counts_sql = "(SELECT *, nullif(count(file_content) OVER (PARTITION BY file_content), 0) AS copies FROM document_files)"
    db.assert_keeps("document_id, folder_flag, copies", content_counts_sql)
    db.assert_one_to_one(
        "s.file_content",
        "r.file_content",
        "result r JOIN document_files s USING (document_id)",
    )
    db.assert_all("title = 'untitled' AND length(document_summary) = 4000")
    db.assert_all("file_content IS NULL OR octet_length(file_content) = 8000")


def collect_record_references(db):
    """Return the foreign keys and a mapping, built row by row, from each (table, id) to the records it references."""
    foreign_keys = db.rows(
        f"WITH {build_config_ctes('linked')} SELECT child_table, child_column, parent_table FROM foreign_keys"
    )
    references = {
        (table, record_id): set()
        for table in SOURCE_TABLES
        for record_id, *_ in db.rows(f"FROM {without_schema(table)}")
    }
    for table, col_name, parent_table in foreign_keys:
        for record_id, parent_id in db.rows(
            f"SELECT #1, {col_name} FROM {without_schema(table)} WHERE {col_name} IS NOT NULL"
        ):
            references[table, record_id].add((parent_table, parent_id))
    return foreign_keys, references


def test_scan_prunes_nulled_and_randomized_columns(db):
    with settings(db.spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        read_schema = executed_plan(
            db.run(plain_strategies.scan_policy_table)
        ).partition("ReadSchema")[2]
    assert (
        "line_total" in read_schema
        and "carrier_tracking_number" not in read_schema
        and "unit_weight" not in read_schema
    )


@pytest.mark.parametrize(
    "declared",
    "datetime2 smalldatetime time float(24) datetimeoffset(7) time(7)".split(),
)
def test_policy_validation_accepts_only_supported_types(spark, tmp_path, declared):
    config_line = ("draft", "policy", 2, f"t\tc\t{declared}\tNULL\tRandom\t")
    config_df = create_df(
        spark,
        "file_name string, file_kind string, line_no int, line_text string",
        config_line,
    )
    config_df.write.parquet(f"{tmp_path}/config_lines.parquet")
    error_code = checks.validate_policy_files(spark, str(tmp_path)).first().fault
    assert error_code == (None if declared == "time(7)" else "no_draw")


def test_only_stored_mappings_are_stable_across_releases(db):
    db.run(releases.compare_two_releases)
    db.assert_keeps(ORDER, "(SELECT DISTINCT * FROM order_headers)")
    db.assert_all(
        "stored_agree AND random_1 <> random_2 AND pseudonym_1 IS NOT DISTINCT FROM pseudonym_2"
    )
    db.assert_consistent("total_due", "pseudonym_1", ORDERS_JOIN)
    for col_name in ("from_set_1", "from_set_2", "stored_set_2"):
        db.assert_permuted(
            "total_due", col_name, ORDERS_JOIN, "SELECT total_due FROM order_headers"
        )
    db.assert_permuted(
        "from_set_1", "from_set_2", "result", "SELECT total_due FROM order_headers"
    )


def test_rotates_pseudonyms(db):
    db.run(releases.reinstall_with_new_pseudonyms)
    for col_name in ("source_id", "old_id", "new_id"):
        db.assert_same(
            f"SELECT {col_name} FROM result", f"SELECT {ENTITY} FROM persons"
        )
    db.assert_permuted("old_id", "new_id", "result", f"SELECT {ENTITY} FROM persons")
    for col_name in ("old_email", "new_email"):
        db.assert_one_to_one("email_address", col_name, source_join_sql("persons"))
    db.assert_all("coalesce(email_changed, old_email IS NULL)")


def test_republishes_with_stricter_policy(db):
    db.run(releases.republish_after_policy_change)
    db.assert_same(
        f"SELECT {ENTITY}, title, first_name_kept FROM result",
        f"SELECT {ENTITY}, NULL, true FROM persons",
    )
    name_pairs_sql = "SELECT unnest([s.first_name, s.last_name]) x, unnest([r.first_name, r.last_name]) y"
    db.assert_one_to_one(
        "x", "y", f"({name_pairs_sql} FROM result r JOIN persons s USING ({ENTITY}))"
    )


def test_backfills_one_year(db):
    db.run(releases.backfill_masked_year)
    db.assert_same(
        "SELECT * EXCLUDE carrier_tracking_number FROM result",
        f"""SELECT {LINE}, line_total, year(modified_date) AS y, if(y = 2023, 2, 1)
            FROM order_details WHERE exported_at < '2023-12-01' OR y = 2023""",
    )
    db.assert_one_to_one(
        "s.carrier_tracking_number", "r.carrier_tracking_number", LINES_JOIN
    )


@on_both_plans
def test_upsert_keeps_latest_order_revision(db):
    db.run(releases.upsert_masked_orders)
    db.assert_same(
        "SELECT source_id, revision_number, order_status, total_due FROM result",
        f"""SELECT DISTINCT {ORDER}, order_status, total_due FROM order_headers
            QUALIFY revision_number = max(revision_number) OVER (PARTITION BY sales_order_id)""",
    )
    db.assert_permuted(
        "source_id",
        "sales_order_id",
        "result",
        "SELECT sales_order_id FROM order_headers",
        loads=5,
    )
    join_sql = (
        source_join_sql("order_headers", "sales_order_id")
        + " AND s.revision_number = r.revision_number"
    )
    db.assert_one_to_one("s.account_number", "r.account_number", join_sql)


@pytest.fixture
def misconfigured_dir(data_dir, tmp_path):
    """Return a data directory with an invalid line in each policy and no catalog default for `freight`."""
    replacements = {
        "config_lines": "replace(line_text, 'Omit', 'Hide') AS line_text",
        "column_catalog": "if(column_name = 'freight', NULL, column_default) AS column_default",
    }
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in replacements:
            duckdb.execute(
                f"COPY (SELECT * REPLACE ({replacements[path.stem]}) FROM '{path}') TO '{tmp_path / path.name}'"
            )
        else:
            (tmp_path / path.name).symlink_to(path)
    return str(tmp_path)
