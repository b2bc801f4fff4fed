"""The text parsers agree with plain Python definitions on generated and edge-case strings."""

from decimal import Decimal, InvalidOperation
import re

from hypothesis import given, settings, strategies as st

from tillroll.functions import excel_day_to_date, is_int32_text, parse_decimal, parse_timestamp

EDGE = ["", " 1", "1 ", "+1", "-0", "007", "2147483647", "2147483648", "-2147483648", "-2147483649",
        "1.", ".5", "-.5", "1e3", "12.000000", "н/д", "١٢", "0x1F", "--1", None]

DECIMAL_SHAPE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def expected_int32(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return False
    return -(2**31) <= int(text) < 2**31


def expected_decimal(text):
    if text is None or not DECIMAL_SHAPE.fullmatch(text):
        return None
    try:
        value = Decimal(text)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 20 else None


text = st.text(alphabet="0123456789+-. e", max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(text, min_size=50, max_size=200))
def test_int_and_decimal_parsers(spark, values):
    values = values + EDGE
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", is_int32_text("s").alias("i"), parse_decimal("s").alias("d")).collect()
    for row in got:
        assert row["i"] == expected_int32(row["s"]), row["s"]
        want = expected_decimal(row["s"])
        if want is None:
            assert row["d"] is None, row["s"]
        else:
            # Generated numbers have at most 11 decimals, so the parsed value must equal them exactly.
            assert row["d"] is not None and row["d"] == want, row["s"]


def test_timestamps_and_day_numbers(spark):
    rows = [
        ("2023-01-05 10:00:00", "44927"), ("2023-02-30 10:00:00", "59"), ("2023-1-5 1:2:3", "60"),
        ("2023-01-05T10:00:00", "1"), ("2023-12-31 23:59:59", "н/д"), ("", ""), (None, "99999999999"),
    ]
    got = spark.createDataFrame(rows, "t string, d string").select(
        parse_timestamp("t").cast("string").alias("t"), excel_day_to_date("d").cast("string").alias("d")
    ).collect()
    assert [r["t"] for r in got] == ["2023-01-05 10:00:00", None, None, None, "2023-12-31 23:59:59", None, None]
    assert [r["d"] for r in got] == ["2023-01-01", "1900-02-28", "1900-02-28", "1900-01-01", None, None, None]


def test_timestamps_do_not_depend_on_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2023-03-12 does not exist in New York; the text is still a valid local time.
        got = spark.createDataFrame([("2023-03-12 02:30:00",), ("2023-11-05 01:30:00",)], "t string").select(
            parse_timestamp("t").cast("string").alias("t")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["t"] for r in got] == ["2023-03-12 02:30:00", "2023-11-05 01:30:00"]
