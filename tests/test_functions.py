"""Column expressions on small rows built here, including the awkward ones."""

from __future__ import annotations

from pyspark.sql import types as T

from strata.functions import normalize_label, plain_decimal, to_int


def test_integer_casts_round_like_sql(spark):
    doubles = spark.createDataFrame([(2.5,), (3.5,), (2.7,), (-2.5,), (None,)], "x double")
    got = [r[0] for r in doubles.select(to_int("x", T.DoubleType())).collect()]
    assert got == [2, 4, 3, -2, None]
    text = spark.createDataFrame([("12.5",), (" 13.5 ",), ("7",), (None,)], "x string")
    got = [r[0] for r in text.select(to_int("x", T.StringType())).collect()]
    assert got == [13, 14, 7, None]


def test_labels_trim_unicode_spaces_but_keep_tabs(spark):
    rows = [(" PJ ",), ("\u00a0Varejo\u2003",), ("\tvarejo",), ("ALTA_RENDA",), ("",), (None,)]
    df = spark.createDataFrame(rows, "x string")
    got = [r[0] for r in df.select(normalize_label("x")).collect()]
    assert got == ["pj", "varejo", "\tvarejo", "alta_renda", "", None]


def test_plain_decimal(spark):
    df = spark.createDataFrame([(999999.0,), (99999.99,), (0.5,), (120.0,)], "x double")
    assert [r[0] for r in df.select(plain_decimal("x")).collect()] == \
        ["999999", "99999.99", "0.5", "120"]
