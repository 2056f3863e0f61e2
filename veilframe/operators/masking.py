"""Mask tables according to a policy: one lookup per mapped column, then a single projection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from operator import add

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.columns import sql_literal, named, named_struct
from veilframe.functions.defaults import Default
from veilframe.functions.draws import below, draw
from veilframe.functions.seeds import Secret, random_seed, keyed_seed
from veilframe.operators.domains import column_domain, map_domain
from veilframe.operators.lookups import Lookup, Unmatched, look_up, fail_on_unmatched
from veilframe.operators.maps import MapError, extend_permutation, extend_pseudonyms
from veilframe.operators.permutations import permutation, random_rank
from veilframe.operators.sizing import fits_broadcast, materialize_unless_small
from veilframe.plans.objects import MapSpec, map_name, map_scope, stored_maps
from veilframe.plans.policy import (
    MAPPED_STRATEGIES,
    PERMUTATION_STRATEGIES,
    PSEUDONYM_STRATEGIES,
    ColumnRef,
    Policy,
    PolicyError,
    Rule,
    Strategy,
)
from veilframe.session import run_concurrently
from veilframe.sources.folders import materialize
from veilframe.sources.store import Store
from veilframe.sources.tables import Tables

_ROW_SEED = "_veil_row_seed"


class MissingDefaultError(PolicyError):
    """Raised when columns require a default value, but neither the policy nor the catalog has a usable one."""

    def __init__(self, columns: Sequence[ColumnRef]):
        super().__init__("no usable default for " + ", ".join(map(str, columns)))
        self.columns = list(columns)


@dataclass(frozen=True)
class Masker:
    """Applies a masking policy for a single run.

    Attributes:
        policy: the masking rules and foreign keys.
        vault: where maps are stored. If omitted, pseudonyms and permutations are computed from
            the secret, and pseudonyms need no join.
        secret: makes generated values deterministic. If omitted, the run uses an ephemeral secret.
        unmatched: how to handle a row whose value is missing from a map.
        run_time: the value of `getdate()`.
        row_keys: for each table, the columns that identify a row. Per-row random values are then derived
            from the secret and that key, so they are deterministic too. Otherwise each row gets a random seed.
    """

    policy: Policy
    vault: Store | None = None
    secret: Secret | None = None
    unmatched: Unmatched = Unmatched.NULL
    run_time: datetime = field(default_factory=datetime.now)
    row_keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    _own_secret: Secret = field(default_factory=Secret, init=False, repr=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "unmatched", Unmatched(self.unmatched))

    def verify(self, tables: Tables) -> None:
        """Raise `PolicyError` if a required column is missing or a default expression is invalid. Reads no data."""
        _require_columns(
            tables,
            [
                column
                for column, rule in self.policy.rules()
                if rule.strategy is not Strategy.OMIT
            ],
        )
        _require_columns(
            tables,
            [
                self.policy.domain_of(column)
                for column, _ in self.policy.rules(PERMUTATION_STRATEGIES)
            ],
        )
        for column in [
            column
            for column, rule in self.policy.rules({Strategy.DEFAULT})
            if rule.default
        ]:
            source = tables[column.table]
            try:
                source.select(self.default_of(source, column).value())
            except AnalysisException as error:
                raise PolicyError(
                    f"the default of {column} is not usable: {error.getCondition()}"
                ) from error

    def extend_maps(self, tables: Tables, admit_children: bool = False) -> None:
        """Add the values of `tables` to every stored map sourced from them.

        With `admit_children`, the permutation of a given table's key also includes the values of the
        foreign keys that reference it. Streaming needs this because a child may arrive before its parent.
        """
        if self.vault is not None:
            specs = [spec for spec in stored_maps(self.policy) if spec.fed_by(tables)]
            specs = (
                [spec.fed_by_all_users() for spec in specs] if admit_children else specs
            )
            run_concurrently(
                self.vault.spark, lambda spec: self.extend_map(tables, spec), specs
            )

    def extend_map(self, tables: Tables, spec: MapSpec) -> None:
        """Add the values of `tables` to one stored map."""
        values = map_domain(tables, spec)
        secret = self.secret and self.secret.derive(spec.name)
        if spec.is_permutation:
            extend_permutation(self.vault, spec.name, values, secret)
        else:
            extend_pseudonyms(
                self.vault, spec.name, values, spec.rule.declared_type, secret
            )

    def stored_pairs(self, column: ColumnRef) -> DataFrame:
        """The stored (fromvalue, tovalue) pairs that mask a column."""
        name = map_name(self.policy, column)
        if not self.vault.exists(name):
            raise MapError(f"{column} needs the map {name}, which has not been filled")
        pairs = self.vault.read(name)
        for scope, value in map_scope(self.policy, column).items():
            pairs = pairs.filter(F.col(scope) == value)
        return pairs.select("fromvalue", "tovalue")

    def columns_read(self, rows: DataFrame, table: str) -> list[str]:
        """Return the columns that masking reads: those with a rule, in rule order, followed by any others."""
        rules = self.policy.output_rules(table)
        domains = {
            self.policy.domain_of(column)
            for column, _ in self.policy.rules(PERMUTATION_STRATEGIES)
        }
        expressions = " ".join(
            rule.default for rule in rules.values() if rule.strategy is Strategy.DEFAULT
        ).lower()
        required = [
            name
            for name, rule in rules.items()
            if rule.strategy in MAPPED_STRATEGIES or rule.strategy is Strategy.KEEP
        ]
        required += self.row_keys.get(table, ())
        required += [
            name
            for name in rows.columns
            if (table, name) in domains or name.lower() in expressions
        ]
        return list(dict.fromkeys(required))

    def needed_part(
        self, rows: DataFrame, table: str, also: Sequence[str] = ()
    ) -> DataFrame:
        """Drop or null out columns that masking does not read. Spark cannot prune through a cache, copy or batch."""
        rules = self.policy.output_rules(table)
        required = {*self.columns_read(rows, table), *also}
        columns = []
        for schema_field in rows.schema:
            if schema_field.name in required:
                columns.append(named(schema_field.name))
            elif schema_field.name in rules:
                columns.append(
                    F.lit(None)
                    .cast(schema_field.dataType)
                    .alias(schema_field.name, metadata=schema_field.metadata)
                )
        return rows.select(*columns)

    def default_of(self, source: DataFrame, column: ColumnRef) -> Default:
        """Return the rule's default, falling back to the source database's catalog and then to the Spark table."""
        rule = self.policy.rule_of(column)
        schema_field = source.schema[column.column]
        catalog_default = self.policy.catalog_defaults.get(
            column
        ) or schema_field.metadata.get("CURRENT_DEFAULT", "")
        return Default(
            rule.default or catalog_default,
            schema_field.dataType,
            rule.declared_type,
            self.run_time,
        )

    def missing_defaults(self, tables: Tables, table: str) -> list[ColumnRef]:
        """Return the columns that need a catalog default but have none compatible with their type."""
        source = tables[table]
        return [
            column
            for column, rule in self.policy.rules({Strategy.DEFAULT})
            if column.table == table
            and not rule.default
            and not self.default_of(source, column).is_usable(
                source.sparkSession, rule.required
            )
        ]

    def mask(
        self,
        tables: Tables,
        table: str,
        carry: Mapping[str, str] | None = None,
        count_unmatched: str | None = None,
    ) -> DataFrame:
        """Return the masked table, with its columns in rule order. Its stored maps must already be populated.

        Args:
            tables: the table itself, and any parent tables that supply the domain of a permutation with no stored map.
            carry: source columns to pass through unmasked, as {new name: source column}.
            count_unmatched: name of an extra column that counts each row's unmatched non-null values.
        """
        rules, carry = self.policy.output_rules(table), carry or {}
        if not rules:
            raise PolicyError(f"the policy outputs no column of {table}")
        _require_columns(tables, [ColumnRef(table, name) for name in rules])
        if missing := self.missing_defaults(tables, table):
            raise MissingDefaultError(missing)

        aliases = {
            name: f"_veil_masked_{i}"
            for i, (name, rule) in enumerate(rules.items())
            if rule.strategy in MAPPED_STRATEGIES
        }
        sampled = {
            name: alias for name, alias in aliases.items() if rules[name].per_row
        }
        mapped = {name: alias for name, alias in aliases.items() if name not in sampled}

        rows = self.needed_part(tables[table], table, also=list(carry.values()))
        rows = self._with_mapped(rows, tables, table, mapped)
        if self.unmatched is Unmatched.DROP:
            for alias in mapped.values():
                rows = rows.filter(F.col(alias).isNotNull())
        # A nondeterministic seed blocks predicate pushdown, so add it only if a rule needs it.
        if any(
            self._draws_per_row(tables[table], ColumnRef(table, name)) for name in rules
        ):
            rows = rows.withColumn(_ROW_SEED, self._row_seed(rows, table))
        if sampled:
            rows = self._with_picks(rows, tables, table, sampled)

        output = {name: named(source) for name, source in carry.items()}
        for name, rule in rules.items():
            if name in mapped and self.unmatched is Unmatched.ERROR:
                output[name] = fail_on_unmatched(
                    named(name), F.col(aliases[name]), f"{table}.{name}"
                )
            elif name in aliases:
                output[name] = F.col(aliases[name])
            else:
                output[name] = self._unmapped_value(
                    tables[table], ColumnRef(table, name), rule
                )
        if count_unmatched:
            unmatched_flags = [
                (named(name).isNotNull() & F.col(alias).isNull()).cast("int")
                for name, alias in mapped.items()
            ]
            output[count_unmatched] = reduce(add, unmatched_flags, F.lit(0))
        return rows.select(*[value.alias(name) for name, value in output.items()])

    def _secret_for(self, *labels: str) -> Secret:
        return (self.secret or self._own_secret).derive(*labels)

    def _with_mapped(
        self, rows: DataFrame, tables: Tables, table: str, aliases: Mapping[str, str]
    ) -> DataFrame:
        """Add the masked value of each mapped column under its temporary name in `aliases`."""
        columns = [ColumnRef(table, name) for name in aliases]
        computed_columns = [
            column
            for column in columns
            if not self.vault
            and self.policy.rule_of(column).strategy in PSEUDONYM_STRATEGIES
        ]
        lookup_columns = [
            column for column in columns if column not in computed_columns
        ]
        lookups = run_concurrently(
            rows.sparkSession,
            lambda column: self._lookup(tables, column),
            lookup_columns,
        )
        rows = look_up(
            rows,
            {
                aliases[column.column]: lookup
                for column, lookup in zip(lookup_columns, lookups)
            },
        )
        for column in computed_columns:
            rows = self._with_keyed_pseudonym(rows, column, aliases[column.column])
        return rows

    def _lookup(self, tables: Tables, column: ColumnRef) -> Lookup:
        rule = self.policy.rule_of(column)
        key = rule.match.key(column.column)
        if rule.strategy is Strategy.FROM_SET:
            secret = self._secret_for(rule.strategy.value, *column)
        elif self.vault is None:
            secret = self._secret_for(map_name(self.policy, column))
        else:
            return Lookup(key, self.stored_pairs(column))
        return Lookup(
            key,
            materialize_unless_small(permutation(self._domain(tables, column), secret)),
        )

    def _domain(self, tables: Tables, column: ColumnRef) -> DataFrame:
        domain_ref = self.policy.domain_of(column)
        _require_columns(tables, [domain_ref])
        return column_domain(tables[domain_ref.table], domain_ref.column)

    def _with_keyed_pseudonym(
        self, rows: DataFrame, column: ColumnRef, alias: str
    ) -> DataFrame:
        """Add the pseudonym that `extend_pseudonyms` would store for the same secret, computed without a join."""
        rule = self.policy.rule_of(column)
        scope = map_scope(self.policy, column)
        key = rule.match.key(column.column)
        seed_input = named_struct(**scope, fromvalue=key) if scope else key
        seeded = rows.withColumn(
            alias,
            keyed_seed(
                self._secret_for(map_name(self.policy, column)), rows, seed_input
            ),
        )
        return seeded.withColumn(
            alias,
            F.when(named(column.column).isNotNull(), draw(rule.declared_type, alias)),
        )

    def _draws_per_row(self, source: DataFrame, column: ColumnRef) -> bool:
        rule = self.policy.rule_of(column)
        if rule.strategy is Strategy.DEFAULT:
            return self.default_of(source, column).is_new_guid
        return rule.strategy is Strategy.RANDOM or rule.per_row

    def _row_seed(self, rows: DataFrame, table: str) -> Column:
        if table not in self.row_keys:
            return random_seed()
        return keyed_seed(
            self._secret_for("rows", table),
            rows,
            F.struct(*map(named, self.row_keys[table])),
        )

    def _with_picks(
        self, rows: DataFrame, tables: Tables, table: str, aliases: Mapping[str, str]
    ) -> DataFrame:
        """Sample a value per row from each column's domain by ranking the domain and looking up a random rank."""

        def build_sample_lookup(name: str) -> Lookup:
            column = ColumnRef(table, name)
            ranked = random_rank(
                self._domain(tables, column), self._secret_for("members", *column)
            )
            values_by_rank = ranked.toDF("tovalue", "fromvalue")
            return Lookup(
                below(max(values_by_rank.count(), 1), F.expr(_column_seed(name))) + 1,
                values_by_rank,
            )

        lookups = run_concurrently(rows.sparkSession, build_sample_lookup, aliases)
        if table not in self.row_keys and not all(
            fits_broadcast(lookup.pairs) for lookup in lookups
        ):
            # Materialize before shuffling on nondeterministic keys, which a retried task might not reproduce.
            rows = materialize(rows)
        return look_up(rows, dict(zip(aliases.values(), lookups)))

    def _unmapped_value(
        self, source: DataFrame, column: ColumnRef, rule: Rule
    ) -> Column:
        data_type = source.schema[column.column].dataType
        if rule.strategy is Strategy.KEEP:
            return named(column.column)
        if rule.strategy is Strategy.SET_NULL:
            return F.lit(None).cast(data_type)
        if rule.strategy is Strategy.RANDOM:
            return draw(rule.declared_type, _column_seed(column.column))
        default = self.default_of(source, column)
        if default.is_new_guid:
            return draw("uniqueidentifier", _column_seed(column.column)).try_cast(
                data_type
            )
        return default.value()


def mask_rows(
    rows: DataFrame, rules: Mapping[str, Rule], table: str = "rows", **options
) -> DataFrame:
    """Mask a standalone DataFrame, extending any stored maps first. `options` are passed to `Masker`."""
    masker = Masker(Policy({table: rules}), **options)
    masker.extend_maps({table: rows})
    return masker.mask({table: rows}, table)


def _require_columns(tables: Tables, columns: Sequence[ColumnRef]) -> None:
    missing = [
        f"{table}.{name}"
        for table, name in columns
        if table not in tables or name not in tables[table].columns
    ]
    if missing:
        raise PolicyError(
            f"the policy needs {', '.join(missing)}, which the given tables lack"
        )


def _column_seed(column: str) -> str:
    return f"concat({_ROW_SEED}, {sql_literal(column)})"
