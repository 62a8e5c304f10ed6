"""Column expressions: money rounding, key normalisation and strict casts."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarbook.functions.casts import strict_cast
from cellarbook.functions.keys import normalize_key, priority_rank
from cellarbook.functions.money import exact_cents_sum, round_half_away


def test_half_cents_round_after_scaling(spark):
    df = spark.createDataFrame([(1.005,), (0.285,), (2.675,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x")).collect()]
    assert got == [1.0, 0.28, 2.68, -0.13]


def test_rounded_before_summing(spark):
    df = spark.createDataFrame([(0.004,), (0.004,)], "p double").select(round_half_away("p").alias("revenue"))
    assert df.agg(exact_cents_sum("revenue")).first()[0] == 0.0


def test_sum_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "revenue double")
    assert df.agg(exact_cents_sum("revenue")).first()[0] is None
    assert df.limit(0).agg(exact_cents_sum("revenue")).first()[0] is None


def test_key_spacing(spark):
    rows = [
        (" a ",), (" a ",), ("\ta\t",), ("   ",), ("",), (None,), ("a \n",), ("007",), ("A",),
        ("123456.0",), (" in ner ",),
    ]
    df = spark.createDataFrame(rows, "k string")
    got = [r[0] for r in df.select(normalize_key("k")).collect()]
    assert got == ["a", "a", "\ta\t", None, None, None, "a \n", "007", "A", "123456.0", "in ner"]


def test_normalising_twice_changes_nothing(spark):
    df = spark.createDataFrame([("  x  ",), ("\t",)], "k string")
    once = df.select(normalize_key("k").alias("k"))
    twice = once.select(normalize_key("k").alias("k"))
    assert once.collect() == twice.collect()


def test_priority_rank(spark):
    df = spark.createDataFrame([("product",), ("Product",), ("attachment",), (None,), ("product ",)], "t string")
    assert [r[0] for r in df.select(priority_rank("t")).collect()] == [0, 1, 1, 1, 1]


def test_int_cast_fails_outside_range(spark):
    df = spark.createDataFrame([(1,), (2**31,)], "v bigint")
    with pytest.raises(Exception, match="does not fit int"):
        df.select(strict_cast(F.col("v"), T.LongType(), T.IntegerType(), "v")).collect()


def test_int_cast_keeps_values_and_nulls(spark):
    df = spark.createDataFrame([(1,), (None,), (-(2**31),)], "v bigint")
    got = [r[0] for r in df.select(strict_cast(F.col("v"), T.LongType(), T.IntegerType(), "v")).collect()]
    assert got == [1, None, -(2**31)]


def test_double_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "v double")
    got = [r[0] for r in df.select(strict_cast(F.col("v"), T.DoubleType(), T.DoubleType(), "v")).collect()]
    assert got == [None, 1.5, None]


def test_text_integers(spark):
    df = spark.createDataFrame([("12",), (None,)], "v string")
    got = [r[0] for r in df.select(strict_cast(F.col("v"), T.StringType(), T.LongType(), "v")).collect()]
    assert got == [12, None]
    bad = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(Exception):
        bad.select(strict_cast(F.col("v"), T.StringType(), T.LongType(), "v")).collect()


def test_text_with_fraction_to_integer(spark):
    df = spark.createDataFrame([("12.0",), ("2.5",)], "v string")
    got = [r[0] for r in df.select(strict_cast(F.col("v"), T.StringType(), T.LongType(), "v")).collect()]
    assert got == [12, 3]
