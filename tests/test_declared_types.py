import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import column, create_df
from veilframe.functions.declared_types import (
    PLAIN_TYPES,
    is_supported_type,
    parse_declared_type,
)

SUPPORTED_TYPES = {
    "tinyint": "smallint",
    "bigint": "bigint",
    "smallmoney": "decimal(10,4)",
    "numeric(38,6)": "decimal(38,6)",
    "decimal(8, 2)": "decimal(8,2)",
    "real": "float",
    "float": "double",
    "datetime2(7)": "timestamp_ntz",
    "datetimeoffset": "timestamp",
    "time(7)": "string",
    "nvarchar(max)": "string",
    "binary(16)": "binary",
    "Switch(bit)": "boolean",
    "Name(nvarchar(50))": "string",
}
UNSUPPORTED_TYPES = [
    "XML(resume)",
    "XML(int)",
    "geography",
    "decimal",
    "decimal(2,3)",
    "decimal(39,0)",
    "point",
    "char(0)",
    "",
]


@pytest.mark.parametrize(("text", "spark_type"), SUPPORTED_TYPES.items())
def test_declared_type_maps_to_spark_type(text, spark_type):
    assert parse_declared_type(text).spark_type == spark_type


@pytest.mark.parametrize("text", UNSUPPORTED_TYPES)
def test_unsupported_type_parses_to_none(text):
    assert parse_declared_type(text) is None


def test_max_length_types_have_capped_size():
    assert parse_declared_type("nvarchar(max)").size == 4000
    assert parse_declared_type("varbinary(max)").size == 8000


TYPE_NAMES = st.sampled_from(
    [*PLAIN_TYPES, "decimal", "nchar", "varbinary", "XML", "Flag", "INT"]
)
TYPE_ARGUMENTS = st.sampled_from(
    ["", "(7)", "(0)", "(max)", "(8,2)", "(2,8)", "()", " ", "\n"]
)
TYPE_DECLARATIONS = st.recursive(
    st.builds(str.__add__, TYPE_NAMES, TYPE_ARGUMENTS),
    lambda inner: st.builds("{}({})".format, TYPE_NAMES, inner),
    max_leaves=2,
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(TYPE_DECLARATIONS, min_size=40))
def test_spark_and_python_agree_on_supported_types(spark, texts):
    texts = [*texts, *SUPPORTED_TYPES, *UNSUPPORTED_TYPES]
    result_df = create_df(spark, "text string", *texts).select(
        is_supported_type(F.col("text")).alias("drawable")
    )
    assert column(result_df, "drawable") == [
        parse_declared_type(text) is not None for text in texts
    ]
