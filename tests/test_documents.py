"""Parsing and typing rules for delivered lines, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultkit.functions import documents as D
from vaultkit.sources.feeds import FieldSpec, parse_feed, rejections, stage

T0 = dt.datetime(2024, 1, 1)


def _feed(spark, lines):
    rows = [("f.jsonl.gz", i + 1, T0, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, delivered_at timestamp_ntz, line string")


# Made-up lines for the test; many are deliberately malformed.
@pytest.mark.parametrize("line, ok, kind", [
    ('{"A":1}', True, "object"),
    ("[1,2]", True, "array"),
    ('{"A":null}', True, "object"),
    ("null", True, "null"),
    ('"text"', True, "string"),
    ("12.50", True, "number"),
    ("true", True, "boolean"),
    ('  {"A":1}\t', True, "object"),
    ('{"A":1,"A":2}', False, None),
    ('{"A":{"B":1,"B":2}}', False, None),
    ('[{"A":1},{"A":1,"A":3}]', False, None),
    ('{"A":010}', False, None),
    ('{"A":1} x', False, None),
    ('{"A":1}{"B":2}', False, None),
    ("1 2", False, None),
    ('{"A":1},{"B":2}', False, None),
    ('{"A":1}]}', False, None),
    ('{"A":"]"}', True, "object"),
    ('{"A":NaN}', False, None),
    ('{"A":1', False, None),
    ("{'A':1}", False, None),
])
def test_exactly_one_json_value(spark, line, ok, kind):
    row = parse_feed(_feed(spark, [line])).first()
    assert row["parsed"] is ok
    assert row["kind"] == kind


def test_blank_lines_are_skipped_not_rejected(spark):
    parsed = parse_feed(_feed(spark, ["", "   ", "\t"]))
    assert [r["blank"] for r in parsed.collect()] == [True, True, True]
    assert rejections("f", parsed, [FieldSpec("a", "A", "string")]).count() == 0


def test_invalid_utf8_replacement_text_is_kept(spark):
    # Made up for the test: a line whose text holds U+FFFD, as decoding invalid bytes gives.
    row = parse_feed(_feed(spark, ['{"A":"�"}'])).select(
        F.variant_get("doc", "$.A", "string").alias("a")).first()
    assert row["a"] == "�"


def test_field_count_counts_null_fields(spark):
    parsed = parse_feed(_feed(spark, ['{"A":null,"B":[1,{"c":null}]}', "[1,2,3]", "7"]))
    counts = [r[0] for r in parsed.select(D.field_count("doc", "kind")).collect()]
    assert counts == [2, 3, None]


FIELDS = [
    FieldSpec("s", "S", "string"),
    FieldSpec("n", "N", "bigint"),
    FieldSpec("d", "D", "decimal"),
    FieldSpec("b", "B", "boolean"),
    FieldSpec("t", "T", "timestamp"),
    FieldSpec("day", "T", "date"),
]


def _typed(spark, line):
    parsed = parse_feed(_feed(spark, [line]))
    staged = stage(parsed, FIELDS).collect()
    rejected = [r["reason"] for r in rejections("f", parsed, FIELDS).collect()]
    return (staged[0] if staged else None), rejected


@pytest.mark.parametrize("text, expected", [("2024.994", 2025), ("2.5", 3), ("-2.5", -3), ('"7"', 7),
                                            ("7", 7), ("1e3", 1000)])
def test_whole_numbers_round_half_away_from_zero(spark, text, expected):
    row, rejected = _typed(spark, f'{{"N":{text}}}')
    assert rejected == [] and row["n"] == expected


@pytest.mark.parametrize("text, expected", [("1.23455", "1.2346"), ("-1.23455", "-1.2346"),
                                            ('"10.6740"', "10.6740"), ("0.00005", "0.0001")])
def test_decimals_round_to_four_places(spark, text, expected):
    row, rejected = _typed(spark, f'{{"D":{text}}}')
    assert rejected == [] and row["d"] == Decimal(expected)


@pytest.mark.parametrize("text", ["12.50", "7.0", "1e3", "-0", "0", "-0.10", "123456789012345678901234567890123456789012"])
def test_strings_keep_the_text_of_numbers(spark, text):
    row, rejected = _typed(spark, f'{{"x":"a \\" 5.0","N":2,"S":{text}}}')
    assert rejected == [] and row["s"] == text and row["n"] == 2


# Made-up documents with values of the wrong kind, for the test.
@pytest.mark.parametrize("line", ['{"N":"two"}', '{"N":"n/a"}', '{"D":"1e3"}', '{"B":"yes"}', '{"B":1}',
                                  '{"B":"true"}', '{"T":"2021-04-31T00:00:00"}', '{"T":20210101}',
                                  '{"T":"2021-01-01T00:00"}', '{"S":{"x":1}}', '{"S":[1]}',
                                  '{"N":99999999999999999999}', '{"N":"12\\n"}', '{"T":"2024-01-01\\n"}'])
def test_values_of_the_wrong_kind_are_bad(spark, line):
    row, rejected = _typed(spark, line)
    assert row is None and rejected == ["bad_value"]


def test_strings_numbers_flags_and_times(spark):
    row, rejected = _typed(spark, '{"S":" Red ","N":null,"B":true,"T":"2021-02-03 04:05:06.789"}')
    assert rejected == []
    assert row["s"] == " Red " and row["n"] is None and row["b"] is True
    assert row["t"] == dt.datetime(2021, 2, 3, 4, 5, 6, 789000) and row["day"] == dt.date(2021, 2, 3)
    row, _ = _typed(spark, '{"S":7}')
    assert row["s"] == "7"
    row, _ = _typed(spark, '{"S":true}')
    assert row["s"] == "true"


def test_names_are_case_sensitive_and_non_objects_give_nulls(spark):
    row, rejected = _typed(spark, '{"s":"lower","N":1}')
    assert rejected == [] and row["s"] is None and row["n"] == 1
    row, rejected = _typed(spark, '[{"S":"x"},{"S":"y"}]')
    assert rejected == [] and all(row[c] is None for c in ("s", "n", "d", "b", "t"))


def test_not_json_is_reported_before_bad_value(spark):
    _, rejected = _typed(spark, '{"N":"two"')
    assert rejected == ["not_json"]
