"""Column expressions against plain-Python statements of the same rules, on generated input."""

import datetime as dt
import re
from decimal import Decimal
import uuid
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.numbers import half_up_hundredths, hundredths_label
from marquee.functions.uuids import time_uuid_timestamp
from marquee.operators import catalog as cat
from marquee.operators import sensors as sn
from marquee.schemas import MOVIES_RAW, SENSOR_MESSAGES

SETTINGS = settings(
    max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def half_up_text(frac: Fraction) -> str:
    hundredths = (frac * 100 + Fraction(1, 2)).__floor__()
    sign = "-" if hundredths < 0 else ""
    return f"{sign}{abs(hundredths) // 100}.{abs(hundredths) % 100:02d}"


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 10**6), st.integers(1, 10)), min_size=1, max_size=40))
def test_mean_label_is_exact_half_up(spark, pairs):
    rows = [(n, n * k - (n // 3)) for n, k in pairs]
    df = spark.createDataFrame(rows, "n long, s2 long")
    label = hundredths_label(half_up_hundredths(F.col("s2"), F.lit(2) * F.col("n")))
    got = [r.label for r in df.select(label.alias("label")).collect()]
    assert got == [half_up_text(Fraction(s2, 2 * n)) for n, s2 in rows]


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_sensor_mean_is_exact_half_up_from_parts(spark, pairs):
    df = spark.createDataFrame(pairs, "cents long, n long")
    whole = F.call_function("div", F.col("cents") - F.pmod("cents", F.lit(100)), F.lit(100)).cast("decimal(38,0)")
    fraction = (F.pmod("cents", F.lit(100)) * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(38,24)")
    got = [r.avg for r in df.select(sn.half_up_mean(whole, fraction, F.col("n")).alias("avg")).collect()]
    want = [float(half_up_text(Fraction(c, 100 * n))) for c, n in pairs]
    assert got == want


ANSWER_PIECES = st.sampled_from(["0", "1", "3", "5", "6", "9", "+", "-", " ", "\t", ".", ",", "x", "５", "０", ""])


def answer_value(answer):
    if answer is None:
        return None
    trimmed = answer.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?[0-9]+", trimmed):
        return None
    return int(trimmed)


SENSOR_FIELDS = st.sampled_from(
    ["0d3c6b1e-5a7f-4c2e-9b8d-1f2e3d4c5b6a", "0D3C6B1E-5A7F-4C2E-9B8D-1F2E3D4C5B6A", " 0d3c6b1e-5a7f-4c2e-9b8d-1f2e3d4c5b6a ",
     "0d3c6b1e5a7f4c2e9b8d1f2e3d4c5b6a", "bad", "", "0d3c6b1e-5a7f-4c2e-9b8d-1f2e3d4c5b6"]
)
TEMPERATURES = st.sampled_from(["20", "20.5", "-0.25", "1e1", "+3.", ".5", "NaN", "Infinity", "20,5", "warm", "", " 18 ", "1E-2", "e5"])


def python_parse(value):
    parts = value.split("|")
    sensor = parts[0].strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", sensor):
        return ("reject", "bad_sensor")
    if len(parts) < 2:
        return ("reject", "no_temperature")
    reading = parts[1].strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", reading):
        return ("reject", "bad_temperature")
    return ("ok", (sensor.lower(), float(reading)))


@SETTINGS
@given(st.lists(st.tuples(SENSOR_FIELDS, st.one_of(st.none(), TEMPERATURES), st.booleans()), min_size=1, max_size=50))
def test_payload_rules_match_python(spark, parts):
    values = [s if t is None else f"{s}|{t}" + ("|extra" if more else "") for s, t, more in parts]
    base = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([(i, base, v) for i, v in enumerate(values)], SENSOR_MESSAGES)
    parsed = {r.seq: (r.sensorid, r.temperature) for r in sn.parse_messages(df).collect()}
    rejected = {r.seq: r.reason for r in sn.rejected_messages(df).collect()}
    for i, v in enumerate(values):
        kind, detail = python_parse(v)
        assert (parsed.get(i) if kind == "ok" else rejected.get(i)) == detail
        assert (i in parsed) != (i in rejected)


@SETTINGS
@given(st.lists(st.integers(0, 2**60 - 1), min_size=1, max_size=40))
def test_time_uuid_decoding_matches_python(spark, ticks):
    texts = [str(uuid.UUID(fields=(t & 0xFFFFFFFF, (t >> 32) & 0xFFFF, 0x1000 | (t >> 48), 0x80, 0, 1))) for t in ticks]
    df = spark.createDataFrame([(t,) for t in texts], "u string")
    got = [r.ts for r in df.select(time_uuid_timestamp(F.col("u")).alias("ts")).collect()]
    epoch = dt.datetime(1970, 1, 1)
    for text, value in zip(texts, got):
        t = uuid.UUID(text).time
        millis = (t - 122192928000000000) // 10000
        assert value == epoch + dt.timedelta(milliseconds=millis)


TITLE_PIECES = st.sampled_from(["The", " ", "\t", "Road", ",", "(", ")", "1984", "()", "(2007-)", "(12)", "夏", "é", "\n", "x"])


def python_title(raw):
    if raw is None:
        return None, None
    t = raw
    while t and ord(t[0]) <= 0x20:
        t = t[1:]
    while t and ord(t[-1]) <= 0x20:
        t = t[:-1]
    m = re.fullmatch(r"(.*)\(([0-9]+)\)", t, flags=re.S)
    if not m:
        return t, None
    head = m.group(1)
    while head and ord(head[0]) <= 0x20:
        head = head[1:]
    while head and ord(head[-1]) <= 0x20:
        head = head[:-1]
    year = int(m.group(2))
    return head, year if year < 2**31 else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(TITLE_PIECES, max_size=7).map("".join)), min_size=1, max_size=50))
def test_title_normalization_matches_python(spark, titles):
    df = spark.createDataFrame([(i, t, "A|b||A") for i, t in enumerate(titles)], MOVIES_RAW)
    got = {r.movieid: (r.title, r.year, r.genres) for r in cat.normalize_movies(df).collect()}
    for i, raw in enumerate(titles):
        assert got[i] == (*python_title(raw), ["A", "b"])


PAYLOAD_VALUES = st.sampled_from(
    ["-0.25", "0", "20.33", "19.999", "-40", "85", "123456789012345678901234567890", "1e1", "-7.0001"]
)


@SETTINGS
@given(st.lists(st.tuples(PAYLOAD_VALUES, st.integers(0, 3)), min_size=1, max_size=30))
def test_payload_means_match_fractions(spark, picks):
    values = [v for v, k in picks for _ in range(k + 1)]
    sensor = "0d3c6b1e-5a7f-4c2e-9b8d-1f2e3d4c5b6a"
    rows = [(i, dt.datetime(2026, 1, 1), f"{sensor}|{v}") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, SENSOR_MESSAGES)
    row = sn.message_averages(sn.parse_with_decimal(df)).first()
    exact = sum(Fraction(Decimal(v)) for v in values) / len(values)
    assert row.n == len(values)
    assert row.avg_temperature == float(Decimal(half_up_text(exact)))
