"""Publish and refresh a masked table as a full copy, as year partitions, as a live view or through upserts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.frames import filter_by_year
from veilframe.functions.columns import named
from veilframe.operators.live_views import masking_query, store_hot_keys, store_secret
from veilframe.operators.masking import Masker
from veilframe.operators.upserts import UpsertTable
from veilframe.plans.objects import published_view_name
from veilframe.plans.policy import ColumnRef, PolicyError, Strategy
from veilframe.session import run_concurrently
from veilframe.sources.folders import materialize
from veilframe.sources.store import FOLDER, VIEW, Store
from veilframe.sources.tables import Tables


def publish(masker: Masker, tables: Tables, table: str, release: Store) -> DataFrame:
    """Write the masked table under its view name, overwriting any previous version, and return the published data."""
    release.creating(VIEW).replace(
        published_view_name(table), masker.mask(tables, table)
    )
    return release.read(published_view_name(table))


def publish_all(masker: Masker, tables: Tables, release: Store) -> dict[str, DataFrame]:
    """Publish all of the policy's output tables concurrently."""
    names = masker.policy.output_tables()
    return dict(
        zip(
            names,
            run_concurrently(
                release.spark,
                lambda name: publish(masker, tables, name, release),
                names,
            ),
        )
    )


def publish_with_lineage(
    masker: Masker, tables: Tables, table: str, release: Store, **mask_options
) -> DataFrame:
    """Publish a table and return its rows with private lineage columns that are excluded from the release.

    `mask_options` are the `carry` and `count_unmatched` arguments of `Masker.mask`. They let the
    data owner validate a release row by row.
    """
    lineage_df = materialize(masker.mask(tables, table, **mask_options))
    release.creating(VIEW).replace(
        published_view_name(table),
        lineage_df.select(*map(named, masker.policy.output_rules(table))),
    )
    return lineage_df


def publish_by_year(
    masker: Masker,
    tables: Tables,
    table: str,
    release: Store,
    date_col: str,
    *,
    reveal_year: bool = False,
) -> DataFrame:
    """Publish a table partitioned by the year of source column `date_col`. The view exposes only the policy's columns.

    Partition directory names leak the year to anyone who can list the files, so callers must opt in
    with `reveal_year` unless the policy keeps the date unmasked.
    """
    if (
        not reveal_year
        and masker.policy.rule_of(ColumnRef(table, date_col)).strategy
        is not Strategy.KEEP
    ):
        raise PolicyError(
            f"yearly folders would reveal the year of {table}.{date_col}, which the policy does not keep"
        )
    release.creating(VIEW).replace(
        published_view_name(table),
        _mask_with_year(masker, tables, table, date_col),
        [FOLDER],
    )
    return release.read(published_view_name(table))


def backfill_year(
    masker: Masker,
    tables: Tables,
    table: str,
    release: Store,
    date_col: str,
    year: int | None,
) -> DataFrame:
    """Re-mask one year partition of a published table without rewriting the other partitions."""
    require_stable_rules(masker, table)
    filtered_tables = {**tables, table: filter_by_year(tables[table], date_col, year)}
    if filtered_tables[table].isEmpty():
        release.drop_partition(published_view_name(table), FOLDER, year)
    else:
        masker.extend_maps(filtered_tables)
        release.replace_partitions(
            published_view_name(table),
            _mask_with_year(masker, filtered_tables, table, date_col),
        )
    return release.read(published_view_name(table))


def upsert_batch(
    masker: Masker, table: str, batch_df: DataFrame, target: UpsertTable
) -> None:
    """Extend the stored mappings with a batch of source rows, mask it and upsert it into the target by masked key."""
    require_stable_rules(masker, table)
    masker.extend_maps({table: batch_df})
    target.merge(masker.mask({table: batch_df}, table))


def publish_live_view(
    masker: Masker, sources: Mapping[str, str], table: str, release: Store
) -> str:
    """Publish a permanent view that masks on read, and return its qualified name for use from any session.

    `sources` holds the SQL name of each required catalog table. The view includes rows added later. Per-row
    random values and non-persisted permutations are regenerated on every read. Values missing from the stored
    mappings count as unmatched until the mappings are extended. Republishing refreshes the list of hot keys.
    """
    if masker.vault is None:
        raise ValueError(
            "a live view needs a vault, since its definition must hold no secret"
        )
    query = masking_query(masker, sources, table)
    store_hot_keys(
        masker.vault, masker.policy, table, release.spark.table(sources[table])
    )
    store_secret(masker.vault, masker.policy, table)
    release.creating(VIEW).define_view(published_view_name(table), query)
    return release.qualified(published_view_name(table))


def unpublish(table: str, release: Store) -> None:
    """Drop the published copy or view of a table, leaving its source and mappings intact."""
    release.drop(published_view_name(table))


def require_stable_rules(masker: Masker, table: str) -> None:
    """Raise `PolicyError` if any rule would give inconsistent results when the table is masked incrementally."""
    for name, rule in masker.policy.output_rules(table).items():
        missing_vault = (
            rule.strategy is Strategy.PSEUDONYM_FROM_SET and masker.vault is None
        )
        if missing_vault or rule.strategy is Strategy.FROM_SET:
            raise PolicyError(
                f"{table}.{name} needs a stored permutation, since the table is masked in parts"
            )


def _mask_with_year(
    masker: Masker, tables: Tables, table: str, date_col: str
) -> DataFrame:
    with_year_df = tables[table].withColumn(FOLDER, F.year(named(date_col)))
    return masker.mask({**tables, table: with_year_df}, table, carry={FOLDER: FOLDER})
