"""Test that jobs with deterministic output match the equivalent SQL on the unmasked tables."""

import pytest

from veilframe.queries import audits, checks, maps, plain_strategies, reports

SQL_EQUIVALENTS = [
    (plain_strategies.scan_policy_table, plain_strategies.NEEDED_LINE_COLUMNS_SQL),
    (plain_strategies.mask_keep, plain_strategies.KEPT_ORDER_COLUMNS_SQL),
    (plain_strategies.mask_omit, plain_strategies.STAFF_WITHOUT_IDENTIFIERS_SQL),
    (plain_strategies.mask_set_null, plain_strategies.NULLIFIED_ORDERS_SQL),
    (maps.domain_distinct, maps.TRACKING_NUMBERS_SQL),
    (maps.domain_union, maps.ALL_NAMES_SQL),
    (maps.map_store_roundtrip, maps.STORED_AND_DROPPED_MAPS_SQL),
    (reports.masked_star_schema_report, reports.SALES_BY_SEGMENT_BRAND_AND_NATION_SQL),
    (reports.masked_revenue_by_offer, reports.REVENUE_BY_OFFER_TYPE_SQL),
    (checks.validate_policy_files, checks.POLICY_ERRORS_SQL),
    (checks.validate_reference_files, checks.REFERENCE_VALIDATION_SQL),
    (checks.check_policy_drift, checks.POLICY_DRIFT_SQL),
    (checks.check_not_null, checks.NULL_COUNTS_SQL),
    (checks.check_foreign_keys, checks.ORPHAN_COUNTS_SQL),
    (checks.check_declared_lengths, checks.OVERLONG_VALUES_SQL),
    (checks.check_lookup_row_loss, checks.LOOKUP_ROW_LOSS_SQL),
    (checks.cascade_lost_rows, checks.CASCADE_DELETES_SQL),
    (audits.audit_frequency_exposure, audits.FREQUENCY_EXPOSURE_SQL),
    (audits.audit_small_groups, audits.SMALL_GROUPS_SQL),
    (audits.audit_kept_column_leaks, audits.LEAKING_COMMENTS_SQL),
]


@pytest.mark.parametrize(
    ("job", "sql"), SQL_EQUIVALENTS, ids=[job.__name__ for job, _ in SQL_EQUIVALENTS]
)
def test_job_matches_equivalent_sql(db, job, sql):
    db.assert_matches(job, sql)
