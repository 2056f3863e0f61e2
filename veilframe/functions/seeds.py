"""Seeds and secrets for random value generation.

Every generated value is a pure function of a string seed. A *random* seed is independent of the data.
A *keyed* seed is a one-way function of a secret and a value, so it is stable across task retries,
repartitioning and separate runs that use the same secret.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampType,
)


class Secret:
    """A key for reproducible random values. If no value is given, a random, unrecoverable key is generated."""

    def __init__(self, value: str | bytes | None = None):
        if value is None:
            value = secrets.token_bytes(32)
        if not value:
            raise ValueError("a secret must not be empty")
        self._key = hashlib.sha256(
            value.encode() if isinstance(value, str) else value
        ).digest()

    def __repr__(self) -> str:
        return "Secret(<hidden>)"

    def derive(self, *labels: str) -> Secret:
        """Derive an independent secret for a single purpose, such as one mapping table."""
        return Secret(hmac.digest(self._key, json.dumps(labels).encode(), "sha256"))

    def below(self, bound: int) -> int:
        """Return an integer in [0, bound), derived deterministically from the secret."""
        return int.from_bytes(self.derive("number")._key, "big") % bound

    def as_column(self, spark: SparkSession) -> Column:
        """Return the key as a scalar subquery. A literal would leak into query plans and event logs."""
        return spark.sql("VALUES (:key)", args={"key": bytearray(self._key)}).scalar()


def random_seed() -> Column:
    """Return a unique seed for every row, including exact duplicates."""
    return F.uuid()


def keyed_seed(secret: Secret, df: DataFrame, value: Column) -> Column:
    """Return a seed that depends only on the secret and `value`, an expression over `df`. Nulls propagate."""
    data_type = df.select(value).schema[0].dataType
    return F.sha2(
        F.concat(secret.as_column(df.sparkSession), _canonical_bytes(value, data_type)),
        256,
    )


def _canonical_bytes(value: Column, data_type: DataType) -> Column:
    """Serialize values to bytes that are equal if and only if the values are, regardless of session time zone."""
    if isinstance(data_type, BinaryType):
        return value
    if isinstance(data_type, StructType):
        encoded_fields = [
            F.hex(_canonical_bytes(value[field.name], field.dataType))
            for field in data_type
        ]
        value = F.array_join(F.array(*encoded_fields), ",", "null")
    elif isinstance(data_type, (ArrayType, MapType)):
        value = F.to_json(value, {"timeZone": "UTC"})
    elif isinstance(data_type, TimestampType):
        value = F.unix_micros(value)
    elif isinstance(data_type, (FloatType, DoubleType)):
        # -0.0 and 0.0 compare equal, so add zero to normalize both to 0.0.
        value = value + 0.0
    return value.cast("string").cast("binary")
