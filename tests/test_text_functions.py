from pyspark.sql import functions as F

from shelfwise.functions.text import parse_flag, parse_float, parse_int_id, parse_numeric_id, trim_spaces


def _eval(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_trim_removes_only_spaces(spark):
    out = _eval(spark, ["  a  ", "\ta\t", " a ", "   ", None], trim_spaces)
    assert out == ["a", "\ta\t", " a ", "", None]


def test_price_parsing(spark):
    values = ["12", " 12.5 ", "1e2", "-3.25", "N/A", "1,299", "Rs 450", "", None, "12.", ".5", "\t12", "12\n"]
    out = _eval(spark, values, parse_float)
    assert out == [12.0, 12.5, 100.0, -3.25, None, None, None, None, None, None, None, None, None]


def test_flag_parsing(spark):
    values = ["True", "false", " yes ", "1", "N", "0", "T", "maybe", "", None, "TRUE", "No"]
    out = _eval(spark, values, parse_flag)
    assert out == [True, False, True, True, False, False, True, None, None, None, True, False]


def test_integer_id_takes_integer_part(spark):
    values = ["12", "12.7", " 12 ", "1e2", "3000000000", "0", "yes", "Q12", "", None, "-4", "12."]
    out = _eval(spark, values, parse_int_id)
    assert out == [12, 12, 12, None, None, 0, None, None, None, None, -4, None]


def test_numeric_id_rounds_half_away_from_zero(spark):
    values = ["12", "12.7", "12.5", "-12.5", "1e3", "3000000000", "99999999999", "abc", None]
    out = _eval(spark, values, parse_numeric_id)
    as_int = [None if v is None else int(v) for v in out]
    assert as_int == [12, 13, 13, -13, 1000, 3000000000, None, None, None]
    assert str(spark.createDataFrame([("1",)], "v string").select(parse_numeric_id("v")).schema[0].dataType) == "DecimalType(10,0)"


def test_parsing_stays_native(spark):
    df = spark.createDataFrame([("1",)], "v string").select(parse_float("v"), parse_flag("v"), parse_int_id("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert F is not None
