"""The lenient amount reader agrees with Python's float() on generated text."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from policyflow.functions import parse_number_or_zero

ALPHABET = "0123456789._eE+- nafityNAFITY"


def _python_reading(text):
    if text is None or not text.strip():
        return 0.0
    try:
        return float(text)
    except ValueError:
        return 0.0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=200, max_size=200))
def test_matches_python_float(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(parse_number_or_zero(F.col("x"))).collect()]
    for text, value in zip(texts, got):
        want = _python_reading(text)
        assert (math.isnan(want) and math.isnan(value)) or want == value, (text, want, value)


# ASCII digits and spaces only: the reader follows Python's rule for ASCII text.
NUMBERISH = st.from_regex(
    r"\A ?[+-]?([0-9]{1,3}(_?[0-9]{1,3}){0,2}|_[0-9])?(\.([0-9]{0,3}_?[0-9]{0,2})?)?([eE][+-]?_?[0-9]{0,2})?_? ?\Z",
    fullmatch=True)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.large_base_example])
@given(st.lists(NUMBERISH, min_size=150, max_size=150))
def test_numberish_matches_python_float(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(parse_number_or_zero(F.col("x"))).collect()]
    for text, value in zip(texts, got):
        want = _python_reading(text)
        assert (math.isnan(want) and math.isnan(value)) or want == value, (text, want, value)
