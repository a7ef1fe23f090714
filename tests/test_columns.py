import datetime as dt


from zonemart.functions.columns import (
    composite_key,
    fill_text,
    first_present,
    flag_label,
    format_decimal,
    iso_date_display,
    iso_display,
    iso_wall_clock,
    to_double,
    to_float,
    to_int,
    zero_to_null,
)


def one(spark, col, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(col("v")).collect()]


def test_to_int_truncates_and_rejects(spark, ansi):
    got = one(spark, to_int, ["12", "12.7", "-12.7", "-0.5", ".5", "1e3", "abc", "1,5", None, " 7 ", "99999999999", ""])
    assert got == [12, 12, -12, 0, 0, None, None, None, None, 7, None, None]


def test_to_int_default_applies_before_cast(spark, ansi):
    got = one(spark, lambda c: to_int(c, default="0"), [None, "abc", "60.0"])
    assert got == [0, None, 60]


def test_to_float_and_double(spark, ansi):
    assert one(spark, to_double, ["1.5", "1,5", "-", "n/d", "", None, "2e2"]) == [1.5, None, None, None, None, None, 200.0]
    got = one(spark, to_float, ["0.1", "x"])
    assert abs(got[0] - 0.1) < 1e-6 and got[1] is None


def test_text_defaults_and_flags(spark, ansi):
    assert one(spark, fill_text, [None, "", "a"]) == ["N/A", "", "a"]
    assert one(spark, flag_label, ["true", "false", "TRUE", " true", None]) == ["SIM", "NAO", "N/A", "N/A", "N/A"]
    df = spark.createDataFrame([(None, "p"), ("m", "p"), (None, None)], "m string, p string")
    assert [r[0] for r in df.select(first_present("m", "p")).collect()] == ["p", "m", "N/A"]
    df = spark.createDataFrame([("Q1", None), (None, "O2")], "q string, o string")
    keys = [r[0] for r in df.select(composite_key([("q", "semCotacao"), ("o", "semOportunidade")])).collect()]
    assert keys == ["Q1_semOportunidade", "semCotacao_O2"]


def test_iso_wall_clock_ignores_offset(spark, ansi):
    got = one(spark, iso_wall_clock, ["2024-05-09T08:00:43.000-0300", "2024-05-09", "garbage", None, "2024-02-30T00:00:00"])
    assert got == [dt.datetime(2024, 5, 9, 8, 0, 43), dt.datetime(2024, 5, 9), None, None, None]
    assert one(spark, iso_display, ["2024-05-09T08:00:43.000-0300"]) == ["09/05/2024 08:00"]
    assert one(spark, iso_date_display, ["2024-05-09", "2024-05-09T01:00:00", None]) == ["09/05/2024", None, None]


def test_format_decimal_half_away_from_zero(spark, ansi):
    got = one(spark, format_decimal, [0.125, 2.675, -1.005, 1234567.5, None], "double")
    assert got == ["0.13", "2.68", "-1.01", "1234567.50", None]


def test_zero_to_null(spark, ansi):
    assert one(spark, zero_to_null, ["0", "0.00", "0,00", "000", "5", "abc", None]) == [None, None, None, None, "5", "abc", None]
