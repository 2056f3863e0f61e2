import re
from collections import Counter
from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import GUID, column, random_text_pattern, create_df, settings
from veilframe import Secret
from veilframe.functions.draws import draw
from veilframe.functions.seeds import random_seed, keyed_seed

TWENTY_YEARS_SECONDS = (datetime(2020, 1, 1) - datetime(2000, 1, 1)).total_seconds()


def draw_samples(spark, declared_type, count=5000):
    seeds_df = spark.range(count).select(random_seed().alias("seed"))
    return seeds_df.select(draw(declared_type, "seed")).toArrow().column(0).to_pylist()


def assert_uniform_frequencies(samples, num_categories):
    counts = Counter(samples)
    expected = sum(counts.values()) / num_categories
    assert len(counts) == num_categories
    assert all(abs(count - expected) < 6.5 * expected**0.5 for count in counts.values())


def assert_uniform(numbers, upper_bound):
    assert 0 <= min(numbers) and max(numbers) < upper_bound
    assert_uniform_frequencies(
        [int(number * 10 / upper_bound) for number in numbers], 10
    )


@pytest.mark.parametrize(
    ("declared_type", "bound"),
    [
        ("tinyint", 255),
        ("smallint", 10**4),
        ("int", 10**9),
        ("bigint", 10**13),
        ("smallmoney", 10**5),
        ("money", 10**11),
        ("real", 10**12),
        ("float", 10**9),
    ],
)
def test_numbers_are_uniformly_distributed(spark, declared_type, bound):
    assert_uniform(draw_samples(spark, declared_type), bound)


@pytest.mark.parametrize(
    ("precision", "scale"),
    [(1, 0), (4, 4), (8, 2), (15, 15), (16, 0), (38, 6), (38, 38)],
)
def test_decimal_digits_are_uniformly_distributed(spark, precision, scale):
    values = draw_samples(spark, f"decimal({precision},{scale})")
    digit_strings = [
        f"{value:.{scale}f}".replace(".", "").lstrip("0").zfill(precision)
        for value in values
    ]
    assert {len(digits) for digits in digit_strings} == {precision}
    for digits_at_position in zip(*digit_strings):
        assert_uniform_frequencies(digits_at_position, 10)


def test_booleans_are_uniformly_distributed(spark):
    assert_uniform_frequencies(draw_samples(spark, "bit"), 2)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
def test_dates_and_times_stay_in_range_in_any_time_zone(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        naive_timestamps = draw_samples(spark, "datetime")
        aware_timestamps = draw_samples(spark, "datetimeoffset")
        dates = draw_samples(spark, "date")
        times = draw_samples(spark, "time(7)")
    assert {ts.microsecond for ts in naive_timestamps + aware_timestamps} == {0}
    assert_uniform(
        [(ts - datetime(2000, 1, 1)).total_seconds() for ts in naive_timestamps],
        TWENTY_YEARS_SECONDS,
    )
    start = datetime(2000, 1, 1, tzinfo=timezone.utc)
    assert_uniform(
        [(ts - start).total_seconds() for ts in aware_timestamps], TWENTY_YEARS_SECONDS
    )
    assert_uniform([(day - date(2000, 1, 1)).days for day in dates], 7305)
    assert all(re.fullmatch(r"\d\d:[0-5]\d:[0-5]\d", time_str) for time_str in times)
    assert_uniform_frequencies([time_str[:2] for time_str in times], 24)


@pytest.mark.parametrize(
    ("length", "count"), [(1, 20000), (2, 10000), (15, 2000), (4000, 20)]
)
def test_strings_have_declared_length_and_use_full_alphabet(spark, length, count):
    texts = draw_samples(spark, f"nvarchar({length})", count)
    assert all(re.fullmatch(random_text_pattern(length), text) for text in texts)
    assert_uniform_frequencies("".join(texts), 69)


def test_adjacent_characters_are_independent(spark):
    text = "".join(draw_samples(spark, "nvarchar(max)", 500))
    assert_uniform_frequencies(zip(text[1::2], text[2::2]), 69**2)


@pytest.mark.parametrize(
    ("length", "count"), [(1, 50000), (100, 500), (767, 100), (768, 100), (8000, 10)]
)
def test_binary_values_have_declared_length_and_no_repeated_blocks(
    spark, length, count
):
    values = draw_samples(spark, f"varbinary({length})", count)
    assert {len(value) for value in values} == {length}
    assert_uniform_frequencies(b"".join(values), 256)
    blocks = [
        value[start : start + 16]
        for value in values
        for start in range(0, length - 15, 16)
    ]
    assert len(set(blocks)) == len(blocks)


def test_guids_are_well_formed_and_unique(spark):
    guids = draw_samples(spark, "uniqueidentifier", 50000)
    assert len(set(guids)) == len(guids)
    assert all(re.fullmatch(GUID, guid) for guid in guids)


def test_hierarchyid_encodes_bounded_integer_in_five_bytes(spark):
    nodes = draw_samples(spark, "hierarchyid")
    assert {len(node) for node in nodes} == {5}
    assert_uniform([int.from_bytes(node, "big") for node in nodes], 100_000)


def test_similar_seeds_produce_uncorrelated_values(spark):
    seeds_df = spark.range(5000).select("id", F.col("id").cast("string").alias("seed"))
    samples = seeds_df.select(
        "id", draw("int", "seed"), draw("int", "seed || 'x'")
    ).collect()
    assert np.abs(np.corrcoef(np.array(samples).T) - np.eye(3)).max() < 0.08


def test_draw_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="geography"):
        draw("geography", "seed")


def collect_seeds(df, value_col, secret="made-up secret"):
    return column(
        df.select(keyed_seed(Secret(secret), df, value_col).alias("seed")), "seed"
    )


def test_keyed_seeds_depend_only_on_secret_and_value(spark):
    df = create_df(spark, "value double", 0.0, -0.0, 1.5, None)
    zero_seed, negative_zero_seed, nonzero_seed, null_seed = collect_seeds(
        df, F.col("value")
    )
    assert zero_seed == negative_zero_seed != nonzero_seed and null_seed is None
    assert collect_seeds(df, F.col("value"), "another made-up secret")[0] != zero_seed


def test_keyed_seeds_distinguish_composite_key_fields(spark):
    df = create_df(
        spark,
        "a string, b string",
        ("x,y", "z"),
        ("x", "y,z"),
        (None, "x"),
        ("x", None),
        ("null", "x"),
    )
    assert len(set(collect_seeds(df, F.struct("a", "b")))) == 5


def test_keyed_seeds_for_timestamps_ignore_session_time_zone(spark):
    df = spark.range(1).select(F.timestamp_seconds(F.lit(10**9)).alias("at"))
    utc_seeds = collect_seeds(df, F.col("at"))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert collect_seeds(df, F.col("at")) == utc_seeds
