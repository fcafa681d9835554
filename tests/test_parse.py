"""Reading link lines: the long and string readings, rejects and the strict mode."""

from __future__ import annotations

import pytest

from iterlytics.operators.parse import (
    classify_edge_lines,
    edge_line_rejects,
    parse_edges,
    parse_edges_strict,
)

# Made-up link lines for the test, most of them malformed on purpose.
LINES = [
    (1, "1 2"),
    (2, "1\t2\t"),
    (3, "1   2 extra"),
    (4, "007 -7"),
    (5, "a.example b.example"),
    (6, " 1 2"),
    (7, "# note"),
    (8, "1.0 2"),
    (9, "9223372036854775808 1"),
    (10, ""),
    (11, "1"),
    (12, "1\t"),
    (13, "+5 3\r"),
    (14, "-9223372036854775808 9223372036854775807"),
    (15, "1\x1c 2"),
    (16, "123x4 5"),
    (17, "1e3 2"),
    (18, "   "),
    (19, "00000000012345\t17\tnofollow"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "line_id bigint, value string")


def test_long_ids(lines):
    got = {r.line_id: (r.src, r.dst) for r in parse_edges(lines, "long").collect()}
    assert got == {
        1: (1, 2), 2: (1, 2), 3: (1, 2), 4: (7, -7), 13: (5, 3),
        14: (-9223372036854775808, 9223372036854775807), 19: (12345, 17),
    }


def test_string_ids(lines):
    got = {r.line_id: (r.src, r.dst) for r in parse_edges(lines, "string").collect()}
    assert got == {
        1: ("1", "2"), 2: ("1", "2"), 3: ("1", "2"), 4: ("007", "-7"),
        5: ("a.example", "b.example"), 6: ("", "1"), 7: ("#", "note"), 8: ("1.0", "2"),
        9: ("9223372036854775808", "1"), 13: ("+5", "3"),
        14: ("-9223372036854775808", "9223372036854775807"), 15: ("1\x1c", "2"),
        16: ("123x4", "5"), 17: ("1e3", "2"), 19: ("00000000012345", "17"),
    }


def test_rejects_complement_edges(lines):
    valid = {r.line_id for r in parse_edges(lines, "long").collect()}
    bad = {r.line_id for r in edge_line_rejects(lines, "long").collect()}
    assert valid.isdisjoint(bad) and valid | bad == {i for i, _ in LINES}
    kept = {r.line_id: r.value for r in edge_line_rejects(lines, "long").collect()}
    assert kept[15] == "1\x1c 2" and kept[10] == ""


def test_null_value_is_invalid(spark):
    df = spark.createDataFrame([(1, None)], "line_id bigint, value string")
    assert classify_edge_lines(df).first().valid is False


def test_strict_fails_on_a_bad_line(lines):
    with pytest.raises(Exception, match="invalid edge line"):
        parse_edges_strict(lines).count()


def test_strict_passes_clean_lines(spark):
    df = spark.createDataFrame([(1, "1 2"), (2, "2\t3\t")], "line_id bigint, value string")
    assert sorted(tuple(r) for r in parse_edges_strict(df).collect()) == [(1, 2), (2, 3)]


REASONS = {
    5: "not_integer", 6: "empty_token", 7: "not_integer", 8: "not_integer", 9: "out_of_range",
    10: "blank", 11: "one_token", 12: "one_token", 15: "not_integer", 16: "not_integer",
    17: "not_integer", 18: "blank",
}


def test_reject_reasons_name_every_invalid_line(lines):
    from iterlytics.functions.edges import long_reject_reason

    rows = classify_edge_lines(lines, "long").select(
        "line_id", "valid", long_reject_reason("value").alias("reason")
    ).collect()
    assert {r.line_id: r.reason for r in rows if r.reason is not None} == REASONS
    assert all((r.reason is None) == r.valid for r in rows)
