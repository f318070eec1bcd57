"""Property checks of the line parser against Python's json module on generated documents."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vaultkit.functions import documents as D
from vaultkit.sources.feeds import parse_feed

NAMES = st.text(alphabet="abcXYZ_ é", min_size=1, max_size=6)
SCALARS = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12), st.text(max_size=8),
                    st.decimals(min_value=-1000, max_value=1000, places=3, allow_nan=False))
VALUES = st.recursive(SCALARS, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(NAMES, inner, max_size=3)), max_leaves=8)
DOCS = st.dictionaries(NAMES, VALUES, min_size=1, max_size=5)


def _dump(value) -> str:
    return json.dumps(value, default=str, ensure_ascii=False)


def _parse(spark, lines):
    rows = [("f", i + 1, dt.datetime(2024, 1, 1), line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, delivered_at timestamp_ntz, line string")
    out = parse_feed(df).select("line_no", "parsed", "kind", D.field_count("doc", "kind").alias("n"))
    return {r["line_no"]: r for r in out.collect()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=st.lists(DOCS, min_size=1, max_size=8))
def test_generated_objects_parse_with_their_field_count(spark, docs):
    lines = [_dump(d) for d in docs]
    got = _parse(spark, lines)
    for i, d in enumerate(docs, start=1):
        assert got[i]["parsed"] and got[i]["kind"] == "object" and got[i]["n"] == len(d)


# Generated documents are made malformed on purpose for the test.
@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(doc=DOCS, tail=st.sampled_from([" x", "{}", "]", "1", ",{}", "}"]))
def test_repeated_names_and_trailing_content_are_rejected(spark, doc, tail):
    name = next(iter(doc))
    body = _dump(doc)
    duplicated = body[:-1] + ", " + json.dumps(name, ensure_ascii=False) + ": 1}"
    got = _parse(spark, [duplicated, body + tail])
    assert not got[1]["parsed"] and not got[2]["parsed"]
