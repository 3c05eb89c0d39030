"""Timestamp rule, strict casts and JSON options on hand-made values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crmlake.functions import json_array_elements, json_member, parse_timestamp, strict_long, strict_timestamp

CASES = [
    ("2024-03-05T06:07:08.9+02:00", dt.datetime(2024, 3, 5, 4, 7, 8)),
    ("2024-03-05T06:07:08-05:30", dt.datetime(2024, 3, 5, 11, 37, 8)),
    ("2024-03-05T06:07:08Z", dt.datetime(2024, 3, 5, 6, 7, 8)),
    (" 2024-03-05T06:07:08 ", dt.datetime(2024, 3, 5, 6, 7, 8)),
    ("2024-03-05", dt.datetime(2024, 3, 5)),
    ("05/03/2024", dt.datetime(2024, 3, 5)),
    ("05/03/2024 06:07:08", dt.datetime(2024, 3, 5, 6, 7, 8)),
    ("20240305", dt.datetime(2024, 3, 5)),
    ("20240305060708", dt.datetime(2024, 3, 5, 6, 7, 8)),
    ("1735728270", dt.datetime(2025, 1, 1, 10, 44, 30)),
    ("Tue, 05 Mar 2024 06:07:08 GMT", dt.datetime(2024, 3, 5, 6, 7, 8)),
    ("2024-02-30", None),
    ("nan", None),
    ("06:07:08", None),
    ("2024-03-05 06:07:08", None),
    ("Tue, 05 Foo 2024 06:07:08 GMT", None),
    (None, None),
]


def test_parse_timestamp_forms(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(CASES)], "i int, s string")
    got = {r.i: r.p for r in df.select("i", parse_timestamp("s").alias("p")).collect()}
    assert [got[i] for i in range(len(CASES))] == [e for _, e in CASES]


def test_parsing_does_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([("2024-03-31T02:30:00",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        berlin = df.select(parse_timestamp("s")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert berlin == dt.datetime(2024, 3, 31, 2, 30)


@pytest.mark.parametrize("bad", ["x", "7.0", "99999999999999999999"])
def test_strict_long_fails_the_job(spark, bad):
    df = spark.createDataFrame([(bad,)], "s string")
    with pytest.raises(Exception):
        df.select(strict_long("s", "test")).collect()


def test_strict_long_keeps_null(spark):
    df = spark.createDataFrame([(None,), ("42",)], "s string")
    assert sorted(r[0] for r in df.select(strict_long("s", "test")).collect() if r[0] is not None) == [42]


def test_strict_timestamp_fails_on_unknown_form(spark):
    df = spark.createDataFrame([("yesterday",)], "s string")
    with pytest.raises(Exception):
        df.select(strict_timestamp("s", "test")).collect()


def test_json_options(spark):
    # Made-up option lists, including broken ones, for the test.
    values = [
        '[{"id":1,"label":"Hot"},{"id":"2","label":""},{"id":"3"},"x",{"id":"4","label":"Say \\"hi\\""}]',
        "[]",
        '{"id":"n","label":"North"}',
        '[{"id":"a"',
        "",
        None,
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", F.explode_outer(json_array_elements("v")).alias("e")).select(
        "i", json_member("e", "id").alias("id"), json_member("e", "label").alias("label")
    )
    got = sorted((tuple(r) for r in rows.collect()), key=repr)
    assert got == sorted(
        [
            (0, "1", "Hot"),
            (0, "2", None),
            (0, "3", None),
            (0, None, None),
            (0, "4", 'Say "hi"'),
            (1, None, None),
            (2, None, None),
            (3, None, None),
            (4, None, None),
            (5, None, None),
        ],
        key=repr,
    )


def test_an_offset_counts_after_a_long_fraction_too(spark):
    texts = ["2025-01-02T03:04:05." + "1" * 30 + "+02:00", "2025-01-02T03:04:05-00:30", "2025-01-02T03:04:05.123456", "not a time at all-ab:cd"]
    got = [r.p for r in spark.createDataFrame([(t,) for t in texts], "s string").select(parse_timestamp("s").alias("p")).collect()]
    assert [p and p.strftime("%H:%M:%S") for p in got] == ["01:04:05", "03:34:05", "03:04:05", None]
