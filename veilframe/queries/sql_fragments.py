"""Common table expressions (CTEs) shared by the SQL queries of several jobs, in the DuckDB dialect."""

from __future__ import annotations

from veilframe.queries.retail import SOURCE_TABLES
from veilframe.sources.tables import without_schema

# Unpivot all source tables into string values, so that queries can filter by the column names in a policy.
CELLS_CTE = "cells AS MATERIALIZED ({})".format(" UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, row_no, is_early, column_name, value
        FROM (
            SELECT row_number() OVER () AS row_no, coalesce(modified_date < '2024-01-01', false) AS is_early,
                   COLUMNS(*)::VARCHAR
            FROM {without_schema(table)}
        ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, is_early))))
        """ for table in SOURCE_TABLES))

SPLIT_LINES_CTE = r"""
split_lines AS (
    SELECT file_kind, file_name, line_no, string_split(regexp_replace(line_text, '\r$', ''), chr(9)) AS f
    FROM config_lines WHERE line_no > 1
)"""

POLICY_LINES_CTES = rf"""{SPLIT_LINES_CTE},
typed_lines AS (
    SELECT *, regexp_replace(replace(f[3], '"', ''), '^\w+\(([a-z]+\(.*\)|[a-z]{{4,}}|bit|int)\)$', '\1') AS base_type
    FROM split_lines WHERE file_kind = 'policy'
),
policy_lines AS (
    SELECT file_name, line_no, f, CASE
        WHEN len(f) <> 6 THEN 'field_count'
        WHEN f[5] NOT IN ('None', 'Omit', 'Default value', 'Set Null', 'Random', 'RandomPseudonym',
                          'RandomPseudonymPerTable', 'RandomFromSet', 'RandomPseudonymFromSet') THEN 'unknown_strategy'
        WHEN contains(f[4], 'NO') AND contains(f[6], 'NULL') THEN 'null_default'
        WHEN contains(f[4], 'NO') AND f[5] = 'Set Null' THEN 'set_null'
        WHEN f[5] IN ('Random', 'RandomPseudonym', 'RandomPseudonymPerTable') AND NOT regexp_full_match(base_type,
            '(tiny|small|big)?int|(small)?money|real|float|bit|date(time(offset)?)?|time\(\d+\)|uniqueidentifier|'
            || 'hierarchyid|(decimal|numeric)\(\d+,\d+\)|(n?(var)?char|(var)?binary)\((\d+|max)\)') THEN 'no_draw'
    END AS fault
    FROM typed_lines
)"""


def build_config_ctes(policy_name: str) -> str:
    """Build the CTEs for `foreign_keys` and a policy's `rules`, including their direct domains and mapping names."""
    return f"""{POLICY_LINES_CTES},
    source_columns AS (SELECT [table_name, column_name] AS id FROM column_catalog),
    foreign_keys AS (
        SELECT f[1] AS child_table, f[2] AS child_column, f[3] AS parent_table, f[4] AS parent_column
        FROM split_lines
        WHERE file_kind = 'references' AND file_name = 'keys' AND len(f) = 4
          AND f[1:2] IN (FROM source_columns) AND f[3:4] IN (FROM source_columns)
        QUALIFY line_no = max(line_no) OVER (PARTITION BY f[1:2])
    ),
    rule_lines AS (
        SELECT f[1] AS table_name, f[2] AS column_name, replace(f[3], '"', '') AS declared_type,
               contains(f[4], 'NO') AS required, f[5] AS strategy, f[6] AS default_text,
               min(line_no) OVER (PARTITION BY f[1:2]) AS place
        FROM policy_lines
        WHERE file_name = '{policy_name}' AND fault IS NULL AND f[1:2] IN (FROM source_columns)
        QUALIFY line_no = max(line_no) OVER (PARTITION BY f[1:2])
    ),
    rules AS (
        SELECT rule_lines.*,
               coalesce(parent_table, table_name) AS domain_table,
               coalesce(parent_column, column_name) AS domain_column,
               strategy LIKE 'Random_%' AS is_mapped,
               strategy LIKE '%FromSet' AS is_permuted,
               strategy = 'Default value' AND default_text = '' AND column_default IS NULL AS lacks_default,
               CASE WHEN strategy = 'RandomPseudonymFromSet'
                    THEN replace(domain_table, '.', '_') || '_' || domain_column
                    WHEN strategy LIKE 'RandomPseudonym%' THEN translate(declared_type, '(,) ', '__')
               END || '_' || strategy || 'Map' AS map_name
        FROM rule_lines
        JOIN column_catalog USING (table_name, column_name)
        LEFT JOIN foreign_keys ON child_table = table_name AND child_column = column_name
    ),
    views AS (
        SELECT table_name, 'vw_' || replace(table_name, '.', '_') || '_Anonymized' AS view_name
        FROM rules WHERE strategy <> 'Omit' GROUP BY ALL HAVING NOT bool_or(lacks_default)
    )"""


# Flag failed lookups for each value of a mapped column. Depends on the `cells` and `rules` CTEs.
LOOKUP_CTES = """
members AS (SELECT DISTINCT table_name AS owner, column_name AS owner_column, value AS member FROM cells),
lookups AS (
    SELECT table_name, column_name, row_no, value, value IS NULL OR (is_permuted AND member IS NULL) AS failed
    FROM rules JOIN cells USING (table_name, column_name)
    LEFT JOIN members ON owner = domain_table AND owner_column = domain_column AND member = value
    WHERE is_mapped
)"""

# Expected source values of each stored mapping, or a null for an empty mapping. Depends on the `cells` and `rules` CTEs.
MAPPED_VALUES_CTES = """
feeds AS (
    SELECT DISTINCT map_name, strategy,
           if(is_permuted, domain_table, table_name) AS feed_table,
           if(is_permuted, domain_column, column_name) AS feed_column,
           if(strategy = 'RandomPseudonym', declared_type, feed_table || '.' || feed_column) AS map_scope
    FROM rules WHERE map_name IS NOT NULL
),
mapped_values AS (
    SELECT map_name, strategy, map_scope, value, bool_or(is_early) AS is_early
    FROM feeds LEFT JOIN cells ON table_name = feed_table AND column_name = feed_column
    GROUP BY ALL
)"""
