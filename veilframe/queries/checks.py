"""Pre-masking checks that validate the config files and check the data against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.audits.configuration import (
    detect_policy_drift,
    validate_policy_lines,
    validate_references,
)
from veilframe.audits.integrity import (
    lookup_row_loss,
    null_counts,
    count_orphans,
    overlong_values,
    surviving_links,
)
from veilframe.operators.cascades import find_cascade_deletes
from veilframe.queries.retail import (
    CASCADE_REFERENCES,
    RECORD_KEYS,
    strip_schema_prefix,
    load_tables_and_policy,
    load_table,
    load_tables,
)
from veilframe.queries.sql_fragments import (
    CELLS_CTE,
    LOOKUP_CTES,
    POLICY_LINES_CTES,
    SPLIT_LINES_CTE,
    build_config_ctes,
)


def validate_policy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each policy file line with its fatal error, if any. Random generation is limited to basic types."""
    policy_lines = load_table(spark, data_dir, "config_lines").filter(
        F.col("file_kind") == "policy"
    )
    return validate_policy_lines(policy_lines, type_variants=False)


POLICY_ERRORS_SQL = f"""
WITH {POLICY_LINES_CTES}
SELECT file_name, line_no, if(len(f) = 6, f[1], NULL) AS table_name, if(len(f) = 6, f[2], NULL) AS column_name,
       fault, count(fault) OVER (PARTITION BY file_name) = 0 AS file_ok
FROM policy_lines
"""


def check_policy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between each policy and the catalog: columns, types, nullability and defaults."""
    tables = load_tables(spark, data_dir, "config_lines", "column_catalog")
    return detect_policy_drift(
        tables["config_lines"].filter(F.col("file_kind") == "policy"),
        tables["column_catalog"],
    )


POLICY_DRIFT_SQL = f"""
WITH {SPLIT_LINES_CTE},
listed AS (
    SELECT file_name, f[1] AS table_name, f[2] AS column_name, arg_max(f, line_no) AS rule
    FROM split_lines WHERE file_kind = 'policy' AND len(f) = 6 GROUP BY ALL
),
held AS (FROM column_catalog, (SELECT DISTINCT file_name FROM config_lines WHERE file_kind = 'policy'))
SELECT file_name, table_name, column_name,
       CASE WHEN rule IS NULL THEN 'catalog_only' WHEN data_type IS NULL THEN 'policy_only' ELSE 'both' END AS presence,
       rule[5] AS strategy, replace(rule[3], '"', '') AS declared_type, data_type AS catalog_type,
       declared_type <> data_type AS type_differs,
       contains(rule[4], 'NO') <> contains(is_nullable, 'NO') AS nullability_differs,
       if(presence = 'both', rule[5:6] = ['Default value', ''] AND column_default IS NULL, NULL) AS default_missing
FROM listed FULL JOIN held USING (file_name, table_name, column_name)
"""


def validate_reference_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each references file line and resolve the root column of its foreign key chain."""
    config_lines, catalog = load_tables(
        spark, data_dir, "config_lines", "column_catalog"
    ).values()
    return validate_references(
        config_lines.filter(F.col("file_kind") == "references"), catalog
    )


REFERENCE_VALIDATION_SQL = f"""
WITH RECURSIVE {SPLIT_LINES_CTE},
known AS (SELECT [table_name, column_name] AS id FROM column_catalog),
parsed AS (
    SELECT file_name, line_no, f[1:2] AS child, f[3:4] AS parent, CASE
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN contains(f[2] || f[4], ',') THEN 'composite'
        WHEN f[1:2] NOT IN (FROM known) THEN 'unknown_child'
        WHEN f[3:4] NOT IN (FROM known) THEN 'unknown_parent'
    END AS unusable
    FROM split_lines WHERE file_kind = 'references'
),
links AS (FROM parsed WHERE unusable IS NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, child)),
reached(file_name, line_no, child, above) AS (
    SELECT file_name, line_no, child, parent FROM links
    UNION
    SELECT r.file_name, r.line_no, r.child, l.parent
    FROM reached r JOIN links l ON l.file_name = r.file_name AND l.child = r.above
),
walks AS (
    SELECT r.file_name, r.line_no, if(bool_or(r.child = above), 'cycle', 'ok') AS outcome,
           max(array_to_string(above, '.')) FILTER (l.child IS NULL) AS root_column
    FROM reached r LEFT JOIN links l ON l.file_name = r.file_name AND l.child = r.above
    GROUP BY ALL
)
SELECT file_name, line_no, coalesce(unusable, outcome, 'overridden') AS verdict, root_column
FROM parsed LEFT JOIN walks USING (file_name, line_no)
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the standard policy and flag NOT NULL violations."""
    return null_counts(
        *load_tables_and_policy(spark, data_dir, "standard", skip_faulty=True)
    )


NULL_COUNTS_SQL = f"""
WITH {build_config_ctes("standard")}, {CELLS_CTE}
SELECT table_name, column_name, required, count(row_no) AS row_count, count(row_no) - count(value) AS null_count,
       required AND count(row_no) > count(value) AS violated
FROM rules LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, required
"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned child rows for each declared foreign key."""
    tables, policy = load_tables_and_policy(
        spark, data_dir, "standard", skip_faulty=True
    )
    return count_orphans(tables, policy.foreign_keys).drop("child_values")


ORPHAN_COUNTS_SQL = f"""
WITH {build_config_ctes("standard")}, {CELLS_CTE},
members AS (SELECT DISTINCT table_name AS owner, column_name AS owner_column, value AS member FROM cells)
SELECT child_table, child_column, parent_table, parent_column,
       count(row_no) AS child_rows, count(row_no) - count(value) AS null_rows,
       count(value) - count(member) AS orphan_rows, count(DISTINCT value) - count(DISTINCT member) AS orphan_values
FROM foreign_keys
LEFT JOIN cells ON table_name = child_table AND column_name = child_column
LEFT JOIN members ON owner = parent_table AND owner_column = parent_column AND member = value
GROUP BY ALL
"""


def check_declared_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strings that exceed the length declared in the standard policy."""
    return overlong_values(
        *load_tables_and_policy(spark, data_dir, "standard", skip_faulty=True)
    )


OVERLONG_VALUES_SQL = rf"""
WITH {build_config_ctes("standard")}, {CELLS_CTE},
limits AS (
    SELECT table_name, column_name, regexp_extract(declared_type, '\d+')::INT AS declared_length
    FROM rules WHERE regexp_full_match(declared_type, 'n?(var)?char\(\d+\)')
)
SELECT table_name, column_name, declared_length, max(length(value))::INT AS longest,
       count(value) FILTER (length(value) > declared_length) AS too_long_rows,
       count(DISTINCT value) FILTER (length(value) > declared_length) AS too_long_values
FROM limits LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, declared_length
"""


def check_lookup_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict row loss per mapped column of the standard policy if unmatched rows are dropped."""
    return lookup_row_loss(
        *load_tables_and_policy(spark, data_dir, "standard", skip_faulty=True)
    )


LOOKUP_ROW_LOSS_SQL = f"""
WITH {build_config_ctes("standard")}, {CELLS_CTE}, {LOOKUP_CTES},
judged AS (SELECT *, sum(failed::INT) OVER (PARTITION BY table_name, row_no) AS failures FROM lookups)
SELECT table_name, column_name, strategy,
       count(row_no) - count(value) AS null_rows, count(value) FILTER (failed) AS unmatched_rows,
       count(*) FILTER (failed AND failures = 1) AS sole_cause_rows,
       count(row_no) AS table_rows, count(*) FILTER (failures > 0) AS table_lost_rows
FROM rules LEFT JOIN judged USING (table_name, column_name)
WHERE is_mapped
GROUP BY ALL
"""


def check_joins_after_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys the standard policy breaks by counting child rows that still join to their original parent."""
    return surviving_links(
        *load_tables_and_policy(spark, data_dir, "standard", skip_faulty=True)
    )


def cascade_lost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all records that must be cascade-deleted to produce a copy with no dangling references."""
    return strip_schema_prefix(
        find_cascade_deletes(
            load_tables(spark, data_dir, *RECORD_KEYS), RECORD_KEYS, CASCADE_REFERENCES
        )
    )


CASCADE_DELETES_SQL = """
WITH RECURSIVE links(table_name, record_id, parent_table, parent_id) AS MATERIALIZED (
    SELECT 'business_entities', business_entity_id, NULL, NULL FROM business_entities
    UNION SELECT 'persons', business_entity_id, 'business_entities', business_entity_id FROM persons
    UNION SELECT 'stores', business_entity_id, 'business_entities', business_entity_id FROM stores
    UNION SELECT 'stores', business_entity_id, 'sales_persons', sales_person_id FROM stores
    UNION SELECT 'employees', business_entity_id, 'persons', business_entity_id FROM employees
    UNION SELECT 'employees', business_entity_id, 'employees', manager_id FROM employees
    UNION SELECT 'sales_persons', business_entity_id, 'employees', business_entity_id FROM sales_persons
    UNION SELECT 'order_headers', sales_order_id, 'persons', customer_id FROM order_headers
    UNION SELECT 'order_headers', sales_order_id, 'stores', store_id FROM order_headers
    UNION SELECT 'order_details', sales_order_detail_id, 'order_headers', sales_order_id FROM order_details
),
lost(table_name, record_id, lost_in_round, path) AS (
    SELECT table_name, record_id, 1, [table_name || record_id]
    FROM links child ANTI JOIN links parent
      ON parent.table_name = child.parent_table AND parent.record_id = child.parent_id
    WHERE parent_id IS NOT NULL
    UNION
    SELECT links.table_name, links.record_id, lost_in_round + 1, list_append(path, links.table_name || links.record_id)
    FROM lost JOIN links ON parent_table = lost.table_name AND parent_id = lost.record_id
    WHERE NOT list_contains(path, links.table_name || links.record_id)
)
SELECT table_name, record_id, min(lost_in_round) AS lost_in_round FROM lost GROUP BY ALL
"""
