"""Policy-driven masking and pseudonymization of related tables on Apache Spark."""

from veilframe.functions.seeds import Secret
from veilframe.operators.lookups import Unmatched
from veilframe.operators.maps import MapError
from veilframe.operators.masking import Masker, MissingDefaultError, mask_rows
from veilframe.plans.config_files import Meanings, load_policy, read_lines
from veilframe.plans.policy import ColumnRef, Match, Policy, PolicyError, Rule, Strategy
from veilframe.sources.store import Site, Store
from veilframe.sources.tables import catalog_tables, parquet_tables

__all__ = [
    "ColumnRef",
    "MapError",
    "Masker",
    "Match",
    "Meanings",
    "MissingDefaultError",
    "Policy",
    "PolicyError",
    "Rule",
    "Secret",
    "Site",
    "Store",
    "Strategy",
    "Unmatched",
    "catalog_tables",
    "load_policy",
    "mask_rows",
    "parquet_tables",
    "read_lines",
]
