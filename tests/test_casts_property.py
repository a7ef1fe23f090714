"""Lenient casts against a plain-Python statement of the same rules, on generated text."""

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from zonemart.functions.columns import to_double, to_int, zero_to_null

PLAIN = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$")
NUMBER = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
ZERO = re.compile(r"^\s*[+-]?(0+([.,]0*)?|[.,]0+)\s*$")


def expected_int(text):
    if text is None or not PLAIN.match(text):
        return None
    value = int(Decimal(text.strip()))  # truncates toward zero
    return value if -2**31 <= value < 2**31 else None


def expected_double(text):
    if text is None or not NUMBER.match(text):
        return None
    return float(text.strip())


def expected_zero_to_null(text):
    if text is not None and ZERO.match(text):
        return None
    return text


numberish = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{0,12}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})? ?\Z", fullmatch=True),
    st.from_regex(r"\A[0-9]{1,4},[0-9]{1,3}\Z", fullmatch=True),
    st.sampled_from(["-", "n/d", "", "abc", "1e3", "12.7", "-0.5", "000", "0,00", "2147483648", "-2147483648"]),
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(numberish, min_size=1, max_size=40))
def test_casts_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(to_int("v").alias("i"), to_double("v").alias("d"), zero_to_null("v").alias("z")).collect()
    for v, r in zip(values, got):
        assert r["i"] == expected_int(v), v
        assert r["d"] == expected_double(v), v
        assert r["z"] == expected_zero_to_null(v), v
