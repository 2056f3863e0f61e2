"""Test reports and audits that depend on randomness, sketches or models against exact results."""

import math
from collections import Counter
from dataclasses import replace

import pytest

from tests.queries.phrases import ENTITY
from tests.support import on_both_plans
from veilframe.audits.suggestions import profile_columns, suggest_strategies
from veilframe.queries import audits, checks, learning, reports
from veilframe.queries.retail import load_tables_and_policy, load_table
from veilframe.queries.sql_fragments import build_config_ctes
from veilframe.sources.tables import without_schema


def test_revenue_by_segment_matches_source(db):
    db.run(reports.masked_revenue_by_segment)
    db.assert_same(
        "SELECT * EXCLUDE moved_orders FROM result",
        """SELECT c_mktsegment, count(*), sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(18,2)))
           FROM orders JOIN customer ON c_custkey = o_custkey GROUP BY 1""",
    )
    top_customers_sql = "SELECT count(o_custkey) AS n FROM orders GROUP BY o_custkey ORDER BY n DESC LIMIT 12"
    unchanged_count = db.value(
        "SELECT coalesce(sum(order_count - moved_orders), 0) FROM result"
    )
    assert unchanged_count <= db.value(
        f"SELECT coalesce(sum(n), 0) FROM ({top_customers_sql})"
    )


def test_masking_preserves_reporting_hierarchy(db):
    db.run(reports.masked_reporting_tree)
    db.assert_same(
        "SELECT source_id, direct_reports, all_reports FROM result",
        f"""WITH RECURSIVE above(report, boss) AS (
                SELECT {ENTITY}, manager_id FROM employees
                UNION SELECT report, manager_id FROM above JOIN employees ON {ENTITY} = boss
            )
            SELECT id, (SELECT count(*) FROM employees WHERE manager_id = id AND {ENTITY} <> id),
                   (SELECT count(*) FROM above WHERE boss = id AND report <> id)
            FROM (SELECT {ENTITY} AS id FROM employees)""",
    )
    key_pairs_sql = f"""(SELECT unnest([s.{ENTITY}, s.manager_id]) x, unnest([r.{ENTITY}, r.manager_id]) y
                FROM result r JOIN employees s ON s.{ENTITY} = source_id)"""
    db.assert_permuted("x", "y", key_pairs_sql, f"SELECT {ENTITY} FROM employees")


@on_both_plans
def test_referential_integrity_after_masking(db):
    db.run(checks.check_joins_after_masking)
    db.assert_same(
        "SELECT * EXCLUDE linked_after FROM result",
        f"""WITH {build_config_ctes("standard")}
            SELECT child_table, child_column, c.strategy, p.strategy, child_rows - null_rows - orphan_rows,
                   c.strategy = p.strategy AND (c.strategy = 'None' OR
                       (c.strategy <> 'RandomPseudonymPerTable' AND c.map_name = p.map_name) IS TRUE)
            FROM ({checks.ORPHAN_COUNTS_SQL})
            JOIN rules c ON c.table_name = child_table AND c.column_name = child_column AND c.strategy <> 'Omit'
            JOIN rules p ON p.table_name = parent_table AND p.column_name = parent_column AND p.strategy <> 'Omit'""",
    )
    db.assert_all(
        "if(safe, linked_after = linked_before, linked_after <= linked_before / 2)"
    )


def test_pseudonym_collisions_match_expected_rate(db):
    for row in db.run(audits.audit_pseudonym_collisions).collect():
        assert row.source_values == db.value(
            f"SELECT count(DISTINCT {row.column_name}) FROM order_details"
        )
        collisions = row.source_values - row.pseudonyms
        expected = max(row.source_values - row.expected_pseudonyms, 0)
        assert (
            abs(collisions - expected) <= 6 * math.sqrt(expected) + 4
            and collisions <= row.merged_values <= 2 * collisions
        )


def test_estimated_domain_sizes(db):
    db.run(audits.approx_domain_sizes)
    db.assert_keeps(
        "table_name, column_name, strategy",
        f"(WITH {build_config_ctes('linked')} FROM rules WHERE is_mapped)",
    )
    for table, col_name, _, row_count, estimate in db.rows("FROM result"):
        ((non_null_count, distinct_count),) = db.rows(
            f"SELECT count({col_name}), count(DISTINCT {col_name}) FROM {without_schema(table)}"
        )
        assert row_count == non_null_count and estimate == pytest.approx(
            distinct_count, rel=0.05, abs=2
        )


def test_estimated_hot_values(db):
    db.run(audits.approx_hot_values)
    audited_columns = {
        "order_details": ["special_offer_id", "product_id"],
        "order_headers": ["customer_id", "ship_to_id", "sales_person_id"],
    }
    for table, col_name in [
        (table, col_name)
        for table, columns in audited_columns.items()
        for col_name in columns
    ]:
        exact_counts_sql = f"SELECT {col_name} AS hot_value, count(*) AS held, sum(held) OVER () AS n FROM {table}"
        db.assert_all(
            "if(approx_rows IS NULL, held < n / 100,"
            " held >= n / 200 AND abs(approx_rows - held) <= n / 200 AND non_null_rows = n)",
            f"({exact_counts_sql} WHERE {col_name} IS NOT NULL GROUP BY 1)"
            f" FULL JOIN (FROM result WHERE column_name = '{col_name}') USING (hot_value)",
        )


def test_estimated_overlaps(db):
    assert db.run(audits.approx_domain_overlap).count() == 28
    for left_col, right_col, union_size, intersection_size in db.rows("FROM result"):
        a, b = (
            set(db.rows(f"SELECT {qualified_col} FROM {qualified_col.split('.')[0]}"))
            - {(None,)}
            for qualified_col in (left_col, right_col)
        )
        assert left_col < right_col
        assert (union_size, intersection_size) == pytest.approx(
            (len(a | b), len(a & b)), abs=max(2, 0.05 * len(a | b))
        )


def area_under_curve(db, score_col, relation="result"):
    ranked_sql = f"SELECT label, rank() OVER (ORDER BY {score_col}) + (count(*) OVER (PARTITION BY {score_col}) - 1) / 2 AS place"
    return db.value(
        f"""SELECT (avg(place) FILTER (label) - (count(*) FILTER (label) + 1) / 2) / count(*) FILTER (NOT label)
            FROM ({ranked_sql} FROM {relation})"""
    )


def assert_beats_category_baseline(db, examples_sql, *score_cols):
    """Assert that each score's AUC is at most 0.02 below a baseline that predicts the mean label per category.

    `examples_sql` must select `id`, `label`, `category` and `training`.
    """
    test_set_sql = (
        f"(FROM ({examples_sql}) WHERE label IS NOT NULL AND training IS NOT TRUE)"
    )
    db.assert_same(
        "SELECT #1, label FROM result", f"SELECT id, label FROM {test_set_sql}"
    )
    positive_rate_sql = f"SELECT avg(label::INT) FROM ({examples_sql}) t WHERE training"
    baseline_sql = f"(SELECT label, coalesce(({positive_rate_sql} AND t.category IS NOT DISTINCT FROM s.category), ({positive_rate_sql})) AS rate"
    baseline_auc = area_under_curve(
        db, "rate", f"{baseline_sql} FROM {test_set_sql} s)"
    )
    assert all(
        area_under_curve(db, score_col) >= baseline_auc - 0.02
        for score_col in score_cols
    )


def test_masked_orders_preserve_model_utility(db):
    db.run(learning.learned_masked_utility)
    examples_sql = """
        SELECT sales_order_id AS id, online_order_flag AS label, ship_method AS category,
               order_date < '2024-01-01' AS training
        FROM order_headers QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1"""
    assert_beats_category_baseline(db, examples_sql, "source_score", "masked_score")
    assert area_under_curve(db, "masked_score") == pytest.approx(
        area_under_curve(db, "source_score"), abs=0.03
    )


def test_attribute_inference_attack_predicts_omitted_flag(db):
    db.run(learning.learned_attribute_inference)
    examples_sql = f"""
        SELECT {ENTITY} AS id, salaried_flag AS label, job_title AS category, modified_date < '2024-01-01' AS training
        FROM employees"""
    assert_beats_category_baseline(db, examples_sql, "score")


def test_suggests_one_strategy_per_column_missing_from_policy(db):
    db.run(learning.learned_policy_suggestion)
    for policy_name in ("standard", "linked"):
        db.assert_same(
            f"SELECT table_name, column_name FROM result WHERE policy_name = '{policy_name}'",
            f"""WITH {build_config_ctes(policy_name)}
                SELECT table_name, column_name FROM column_catalog ANTI JOIN rules USING (table_name, column_name)""",
        )
    db.assert_all("confidence BETWEEN 0 AND 1")


def test_suggestions_for_held_out_columns_beat_majority_class_baseline(spark, data_dir):
    tables, policy = load_tables_and_policy(spark, data_dir, "linked")
    held_out_rules = dict(list(policy.rules())[::3])
    training_rules = {
        table: {
            col_name: rule
            for col_name, rule in rules.items()
            if (table, col_name) not in held_out_rules
        }
        for table, rules in policy.tables.items()
    }
    catalog_df = load_table(spark, data_dir, "column_catalog")
    suggestions = suggest_strategies(
        profile_columns(tables), catalog_df, replace(policy, tables=training_rules)
    ).collect()
    suggested_strategies = {
        (row.table_name, row.column_name): row.strategy for row in suggestions
    }
    correct_count = sum(
        suggested_strategies[column] == rule.strategy
        for column, rule in held_out_rules.items()
    )
    assert correct_count >= 1.3 * max(
        Counter(rule.strategy for rule in held_out_rules.values()).values()
    )
