"""Test jobs that build, extend, prune and invert maps against their source tables."""

from tests.queries.phrases import LINE, below
from tests.support import on_both_plans
from veilframe.queries import maps

INITIAL_LOAD_FILTER = "modified_date < '2024-01-01'"


def assert_uncorrelated(db, output_col):
    ranks_sql = f"SELECT rank() OVER (ORDER BY fromvalue) AS a, rank() OVER (ORDER BY {output_col}) AS b FROM result"
    assert db.value(
        f"SELECT count(*) < 1000 OR abs(corr(a, b)) < 0.16 FROM ({ranks_sql})"
    )


def assert_map_extended(db, keys_sql):
    """Assert that the second load adds the new keys and preserves existing mappings.

    `keys_sql` selects the map's keys as `v`, with an `early` flag for those in the initial load.
    """
    expected_sql = f"SELECT * EXCLUDE early, if(bool_or(early), 1, 2) FROM ({keys_sql}) WHERE v IS NOT NULL GROUP BY ALL"
    db.assert_same(
        "SELECT * EXCLUDE (tovalue, first_tovalue) FROM result", expected_sql
    )
    db.assert_all(
        "if(added_in = 1, first_tovalue = tovalue, first_tovalue IS NULL AND tovalue IS NOT NULL)"
    )


def test_random_rank(db):
    db.run(maps.domain_random_rank)
    db.assert_same(
        "SELECT fromvalue FROM result",
        "SELECT DISTINCT rowguid FROM order_details WHERE rowguid NOT NULL",
    )
    db.assert_same(
        "SELECT row_num FROM result", "SELECT row_number() OVER () FROM result"
    )
    assert_uncorrelated(db, "row_num")


def test_stored_permutation(db):
    db.run(maps.domain_permutation)
    db.assert_same(
        "SELECT fromvalue FROM result", f"SELECT DISTINCT {LINE} FROM order_details"
    )
    db.assert_permuted(
        "fromvalue", "tovalue", "result", f"SELECT {LINE} FROM order_details"
    )
    assert_uncorrelated(db, "tovalue")


def test_extends_global_map(db):
    db.run(maps.map_extend_global)
    assert_map_extended(
        db,
        f"""SELECT due_date AS v, {INITIAL_LOAD_FILTER} AS early FROM order_headers
            UNION ALL SELECT start_date, {INITIAL_LOAD_FILTER} FROM special_offers
            UNION ALL SELECT order_date, false FROM order_headers""",
    )


def test_extends_scoped_map(db):
    db.run(maps.map_extend_scoped)
    columns = [
        ("order_headers", "sub_total"),
        ("order_headers", "total_due"),
        ("order_details", "unit_price"),
    ]
    queries = [
        f"SELECT '{table}' t, '{col_name}' c, {col_name} AS v, {INITIAL_LOAD_FILTER} AS early FROM {table}"
        for table, col_name in columns
    ]
    assert_map_extended(db, " UNION ALL ".join(queries))
    db.assert_unique("(fromvalue, tovalue)")


def test_extends_permutation(db):
    db.run(maps.map_extend_permutation)
    assert_map_extended(
        db,
        f"SELECT sales_order_id AS v, {INITIAL_LOAD_FILTER} AS early FROM order_headers",
    )
    for load_number in (1, 2):
        mappings_sql = f"(FROM result WHERE added_in = {load_number})"
        db.assert_permuted(
            "fromvalue",
            "tovalue",
            mappings_sql,
            f"SELECT fromvalue FROM {mappings_sql}",
        )


def test_extends_map_without_collisions(db):
    db.run(maps.map_without_collisions)
    assert_map_extended(
        db,
        f"SELECT sales_order_id AS v, {INITIAL_LOAD_FILTER} AS early FROM order_headers",
    )
    db.assert_unique("tovalue")
    row_count = db.value("SELECT count(*) FROM result")
    upper_bound = min(10**power for power in range(18) if 10**power >= 2 * row_count)
    db.assert_all(below(tovalue=upper_bound))
    bucket_fractions = db.rows(
        f"SELECT count(*) / {row_count} FROM result GROUP BY tovalue * 10 // {upper_bound}"
    )
    assert row_count < 1000 or all(
        0.04 < fraction < 0.16 for (fraction,) in bucket_fractions
    )
    assert_uncorrelated(db, "tovalue")


def test_prunes_unused_mappings(db):
    db.run(maps.map_prune)
    db.assert_same(
        "SELECT fromvalue, kept FROM result",
        """SELECT account_number, count(*) FILTER (order_date >= '2023-01-01') > 0
           FROM order_headers WHERE account_number IS NOT NULL GROUP BY 1""",
    )
    db.assert_all("if(kept, tovalue = first_tovalue, tovalue IS NULL)")


@on_both_plans
def test_inverse_mapping_restores_original_keys(db):
    db.run(maps.restore_original_keys)
    db.assert_same(
        f"SELECT {LINE}, special_offer_id FROM result",
        f"SELECT {LINE}, o.special_offer_id FROM order_details LEFT JOIN special_offers o USING (special_offer_id)",
    )
    db.assert_permuted(
        LINE, "masked_detail_id", "result", f"SELECT {LINE} FROM order_details"
    )
    db.assert_permuted(
        "special_offer_id",
        "masked_offer_id",
        "result",
        "SELECT special_offer_id FROM special_offers",
    )
