"""Test the job for each masking strategy against its source tables."""

import pytest

from tests.queries.phrases import (
    ENTITY,
    LINE,
    LINES_JOIN,
    ORDER,
    ORDERS_JOIN,
    PERSONS_JOIN,
    RUN_TIME,
    below,
    random_text_predicate,
)
from tests.support import GUID, on_both_plans
from veilframe.queries import draws, permuted_columns, plain_strategies, pseudonyms

RANDOM_VALUE_CASES = {
    draws.random_integer: (
        LINE,
        "order_details",
        below(as_tinyint=255, as_smallint=1e4, as_int=1e9, as_bigint=1e13),
    ),
    draws.random_decimal: (
        LINE,
        "order_details",
        below(unit_price_discount=1, line_total=1e32, unit_weight=1e6),
    ),
    draws.random_money: (
        ORDER,
        "order_headers",
        below(sub_total=1e11, freight=1e5, total_due=1e11),
    ),
    draws.random_float: (LINE, "order_details", below(as_real=1e12, as_float=1e9)),
    draws.random_boolean: (ORDER, "order_headers", "online_order_flag IS NOT NULL"),
    draws.random_temporal: (
        ORDER,
        "order_headers",
        "year(order_date) < 2020 AND ship_date::TIME IS NOT NULL",
    ),
    draws.random_string: (
        ORDER,
        "order_headers",
        random_text_predicate(ship_method=1, card_approval_code=15, order_comment=128),
    ),
    draws.random_binary: (
        "document_id",
        "document_files",
        "octet_length(as_binary_1 || as_varbinary_100 || as_varbinary_max) = 8101"
        " AND NOT starts_with(hex(as_varbinary_max), hex(as_varbinary_100))",
    ),
    draws.random_uuid: (LINE, "order_details", f"rowguid SIMILAR TO '{GUID}'"),
    draws.random_hierarchy_id: (
        ENTITY,
        "employees",
        "hex(organization_node) < '00000186A0'",
    ),
}


@pytest.mark.parametrize("job", RANDOM_VALUE_CASES, ids=lambda job: job.__name__)
def test_random_masking_preserves_rows_and_generates_valid_values(db, job):
    keys, table, condition = RANDOM_VALUE_CASES[job]
    db.run(job)
    db.assert_keeps(keys, table)
    db.assert_all(condition)


def test_random_values_of_multiple_types(db):
    db.run(plain_strategies.mask_random)
    db.assert_keeps(ENTITY, "persons")
    db.assert_all(
        f"{random_text_predicate(title=8)} AND name_style IS NOT NULL AND year(modified_date) < 2020"
    )
    db.assert_unique("title")


def test_explicit_defaults(db):
    db.run(plain_strategies.mask_default_explicit)
    expected_sql = f"SELECT {ORDER}, order_date, {RUN_TIME}, NULL, 0, sub_total + freight, 'withheld' FROM order_headers"
    db.assert_same("SELECT * EXCLUDE rowguid FROM result", expected_sql)
    db.assert_unique("rowguid")


def test_catalog_defaults(db):
    db.run(plain_strategies.mask_default_catalog)
    expected_sql = (
        f"SELECT {ORDER}, 1, true, 'Parcel', 4.5, {RUN_TIME} FROM order_headers"
    )
    db.assert_same("SELECT * EXCLUDE rowguid FROM result", expected_sql)
    db.assert_unique("rowguid")


def assert_lists_every_value(db, *qualified_cols):
    count_queries = [
        f"SELECT '{table}', '{col_name}', {col_name}, count(*) FROM {table} WHERE {col_name} IS NOT NULL GROUP BY ALL"
        for table, col_name in (
            qualified_col.split(".") for qualified_col in qualified_cols
        )
    ]
    db.assert_same(
        "SELECT * EXCLUDE tovalue FROM result", " UNION ALL ".join(count_queries)
    )


@on_both_plans
def test_pseudonyms_shared_by_type(db):
    db.run(pseudonyms.mask_pseudonym_global)
    assert_lists_every_value(
        db,
        "persons.first_name",
        "persons.last_name",
        "persons.middle_name",
        "stores.store_name",
    )
    db.assert_one_to_one(
        "(fromvalue, column_name = 'middle_name')", "tovalue[:30]", "result"
    )
    db.assert_all(
        f"if(column_name = 'middle_name', {random_text_predicate(tovalue=30)}, {random_text_predicate(tovalue=50)})"
    )


@on_both_plans
def test_column_scoped_pseudonyms(db):
    db.run(pseudonyms.mask_pseudonym_per_table)
    assert_lists_every_value(
        db, f"persons.{ENTITY}", "order_headers.customer_id", "order_headers.ship_to_id"
    )
    db.assert_unique("(fromvalue, tovalue)")


@on_both_plans
def test_table_scoped_pseudonyms(db):
    db.run(pseudonyms.mask_pseudonym_table_scope)
    assert_lists_every_value(
        db,
        "order_headers.due_date",
        "order_headers.ship_date",
        "special_offers.start_date",
        "special_offers.end_date",
    )
    db.assert_one_to_one("(table_name, fromvalue)", "(fromvalue, tovalue)", "result")


@on_both_plans
def test_case_insensitive_pseudonyms(db):
    db.run(pseudonyms.mask_pseudonym_ignoring_case)
    normalized_email = "translate(rtrim(s.email_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    db.assert_one_to_one(normalized_email, "r.email_address", PERSONS_JOIN)
    email_counts_sql = f"(SELECT *, nullif(count({normalized_email}) OVER (PARTITION BY {normalized_email}), 0) AS sharers FROM persons s)"
    db.assert_keeps(f"{ENTITY}, sharers", email_counts_sql)


def test_pseudonyms_are_deterministic_per_secret(db):
    db.run(pseudonyms.mask_pseudonym_by_secret)
    db.assert_same(
        "SELECT fromvalue, row_count, same_ab, same_ac FROM result",
        "SELECT account_number, count(*), true, false FROM order_headers WHERE account_number IS NOT NULL GROUP BY 1",
    )
    db.assert_unique("pseudonym_a")


@on_both_plans
def test_permutes_column_over_its_own_values(db):
    db.run(permuted_columns.mask_from_set)
    db.assert_keeps(LINE, "order_details")
    for col_name in ("product_id", "order_qty"):
        db.assert_permuted(
            f"s.{col_name}",
            f"r.{col_name}",
            LINES_JOIN,
            f"SELECT {col_name} FROM order_details",
        )


@on_both_plans
def test_permutes_foreign_key_over_parent_keys(db):
    db.run(permuted_columns.mask_from_set_fk)
    db.assert_keeps(LINE, "order_details")
    db.assert_permuted(
        "s.special_offer_id",
        "r.special_offer_id",
        LINES_JOIN,
        "SELECT special_offer_id FROM special_offers",
    )


@on_both_plans
def test_stored_permutations_of_names(db):
    db.run(permuted_columns.mask_pseudonym_from_set)
    db.assert_keeps(ENTITY, "persons")
    for col_name in ("first_name", "last_name"):
        db.assert_permuted(
            f"s.{col_name}",
            f"r.{col_name}",
            PERSONS_JOIN,
            f"SELECT {col_name} FROM persons",
        )


@on_both_plans
def test_per_row_sampling_is_uniform(db):
    db.run(permuted_columns.mask_from_set_per_row)
    db.assert_keeps(ORDER, "order_headers")
    domains = {
        "sales_person_id": f"SELECT {ENTITY} FROM sales_persons",
        "ship_method": "SELECT DISTINCT ship_method FROM order_headers WHERE ship_method IS NOT NULL",
    }
    for col_name, domain_sql in domains.items():
        db.assert_all(f"{col_name} IN ({domain_sql})")
        counts_sql = f"SELECT count({col_name}) AS n FROM ({domain_sql}) d(m) LEFT JOIN result ON {col_name} = m GROUP BY m"
        db.assert_all(
            "abs(n - mean) <= 7 * sqrt(mean) + 7",
            f"(SELECT n, avg(n) OVER () AS mean FROM ({counts_sql}))",
        )


@on_both_plans
def test_foreign_keys_share_parent_permutation(db):
    db.run(permuted_columns.mask_pseudonym_from_set_fk)
    db.assert_same(
        f"SELECT {ORDER}, customer_guid, ship_to_guid FROM result",
        f"""SELECT {ORDER}, c.rowguid, t.rowguid FROM order_headers
            LEFT JOIN persons c ON c.{ENTITY} = customer_id LEFT JOIN persons t ON t.{ENTITY} = ship_to_id""",
    )
    key_pairs_sql = f"(SELECT unnest([s.customer_id, s.ship_to_id]) x, unnest([r.customer_id, r.ship_to_id]) y FROM {ORDERS_JOIN})"
    db.assert_permuted("x", "y", key_pairs_sql, f"SELECT {ENTITY} FROM persons")


@on_both_plans
def test_preserves_foreign_key_chain_across_five_tables(db):
    db.run(permuted_columns.mask_key_chain)
    db.assert_same(
        "SELECT * EXCLUDE sales_person_id FROM result",
        f"""SELECT {ORDER}, commission_pct, job_title, person_type, e.rowguid
            FROM order_headers JOIN sales_persons ON {ENTITY} = sales_person_id
            JOIN employees USING ({ENTITY}) JOIN persons USING ({ENTITY}) JOIN business_entities e USING ({ENTITY})""",
    )
    db.assert_permuted(
        "s.sales_person_id",
        "r.sales_person_id",
        ORDERS_JOIN,
        f"SELECT {ENTITY} FROM business_entities",
    )


@on_both_plans
def test_permutes_composite_key(db):
    db.run(permuted_columns.mask_composite_key)
    source_key, masked_key = (
        f"{alias}.special_offer_id || '/' || {alias}.product_id" for alias in "sr"
    )
    db.assert_permuted(
        source_key, masked_key, LINES_JOIN, f"SELECT {source_key} FROM order_details s"
    )
    key_counts_sql = f"(SELECT *, nullif(count({source_key}) OVER (PARTITION BY {source_key}), 0) AS pair_rows FROM order_details s)"
    db.assert_keeps(f"{LINE}, pair_rows", key_counts_sql)
