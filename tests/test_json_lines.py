"""Test JSON Lines parsing against Python's json module. All input lines are synthetic."""

import json
import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from tests.compare import collect_sorted_rows
from tests.rows import make_dataframe
from watchlake.functions.json_lines import (
    infer_field_types,
    parse_events,
    parse_events_in_any_case,
)
from watchlake.schemas import RAW_EVENT

EDGE_CASE_LINES = [
    "",
    " \t ",
    "\f",
    "{}",
    ' {"user_id": "padded"}\t',
    "null",
    "12",
    '"text"',
    '[{"user_id": "in a list"}]',
    '{"user_id": "a"} and more',
    '{"user_id": "a"}{"user_id": "b"}',
    '{"user_id": "a"},{"user_id": "b"}',
    '{"user_id": "a"},{}]}',
    '{"user_id": "a"}],"items":[{}',
    '{"user_id": "a"},{"user_id": "b"}]}',
    '{"user_id": "a", "other": [{}',
    "null,{}",
    '{"user_id": "a",}',
    "{'user_id': 'a'}",
    '{user_id: "a"}',
    '{"user_id": "raw\ttab"}',
    '{"other": "bad \\q escape"}',
    '{"other": NaN}',
    '{"other": 01}',
    '{"other": [',
    '{"genre": "lost", "user_id": [nul, null]}',
    '{"watch_seconds": [tre], "unparsed": "x"}',
    '{"user_id": "cut \\u00',
    '{"user_id": "first", "user_id": "last", "USER_ID": "upper"}',
    '{"user_id": "first", "user_id": null}',
    '{"\\u0075ser_id": "escaped name", "\\u0047enre": "escaped capital"}',
    '{"devİce": "not ASCII", "player": {"device": "nested"}}',
    '{"content_id": 12, "genre": true, "device": {"z": [1, "s"], "a": null}, "user_id": 1.5}',
    '{"user_id": "12", "genre": "true", "device": "{}", "content_id": "s", "": ""}',
    '{"watch_seconds": "12", "user_id": "kept"}',
    '{"watch_seconds": "\\u00312"}',
    '{"Watch_Seconds": "\\u002d1"}',
    '{"watch_seconds": 7, "content_title": "7"}',
    '{"watch_seconds": ""}',
    '{"watch_seconds": "x", "watch_seconds": 3}',
    '{"watch_seconds": 12.0}',
    '{"watch_seconds": 1e2}',
    '{"watch_seconds": true}',
    '{"watch_seconds": [1]}',
    '{"watch_seconds": {"a": 1, "a": 2}, "genre": "kept"}',
    '{"watch_seconds": {"a": 1, "a": 2}, "watch_seconds": 5}',
    '{"watch_seconds": 5, "watch_seconds": {"a": 1, "a": 2}}',
    '{"watch_seconds": -0}',
    '{"watch_seconds": -9223372036854775808}',
    '{"watch_seconds": 9223372036854775808}',
    '{"other": {"a": 1, "a": 2}, "watch_seconds": null}',
    json.dumps({"content_title": '夜 "\\' * 10_000}),
]
JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "decimal",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}

texts = st.text('s"\\{}[],: 1é\U0001f3ac', max_size=6)
scalars = (
    st.none() | st.booleans() | st.integers(-(2**65), 2**65) | st.just(2.5) | texts
)
values = st.recursive(
    scalars, lambda v: st.lists(v) | st.dictionaries(texts, v), max_leaves=3
)
names = st.sampled_from([*RAW_EVENT.names, "Watch_Seconds", "GENRE", "other"])
objects = st.lists(st.tuples(names, values), max_size=5).map(
    lambda pairs: "{"
    + ", ".join(f'"{name}": {json.dumps(value)}' for name, value in pairs)
    + "}"
)
corrupted_lines = st.builds(
    lambda line, i, noise: line[:i] + noise + line[i + 1 :],
    objects,
    st.integers(0, 60),
    texts,
)


def top_level_pairs(line: str) -> list[tuple] | None:
    def reject_constant(constant):
        raise ValueError(constant)

    def record_pairs(pairs):
        object_pairs.append(pairs)
        return dict(pairs)

    object_pairs = []
    try:
        value = json.loads(
            line, object_pairs_hook=record_pairs, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return object_pairs[-1] if isinstance(value, dict) else None


def escaped(character: re.Match) -> str:
    return json.dumps(character[0]).strip('"').upper().replace("U", "u")


def as_text(value) -> str | None:
    if value is None:
        return None
    if not isinstance(value, str):
        compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        value = re.sub("[\ud800-\udfff\U00010000-\U0010ffff]", escaped, compact_json)
    return value.encode(errors="replace").decode()


def expected_row(line: str, normalize_key) -> tuple:
    pairs = top_level_pairs(line)
    fields = {normalize_key(name): value for name, value in pairs or []}
    seconds = fields.get("watch_seconds")
    seconds_valid = seconds is None or (
        type(seconds) is int and -(2**63) <= seconds < 2**63
    )
    row = {name: as_text(fields.get(name)) for name in RAW_EVENT.names}
    row["watch_seconds"] = seconds if seconds_valid else None
    parse_error = (
        "not_json" if pairs is None else None if seconds_valid else "bad_watch_seconds"
    )
    return line, *row.values(), parse_error


def generate_lines() -> list[str]:
    lines = []

    @settings(
        max_examples=1200,
        deadline=None,
        derandomize=True,
        suppress_health_check=HealthCheck,
    )
    @given(objects | corrupted_lines)
    def collect_example(line):
        lines.append(line)

    collect_example()
    return lines


def assert_same_rows(actual: DataFrame, expected: list[tuple]) -> None:
    actual = Counter(collect_sorted_rows(actual))
    expected = Counter(expected)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def test_parsing_matches_python_json_module(spark):
    lines = EDGE_CASE_LINES + generate_lines()
    raw_df = make_dataframe(spark, "raw_line string", [(line,) for line in lines])
    non_blank_lines = [line for line in lines if line.strip(" \t")]

    expected_case_sensitive = [expected_row(line, str) for line in non_blank_lines]
    assert_same_rows(parse_events(raw_df), expected_case_sensitive)

    expected_case_insensitive = [
        expected_row(line, str.lower) for line in non_blank_lines
    ]
    assert_same_rows(parse_events_in_any_case(raw_df), expected_case_insensitive)

    expected_types = [
        (line, name, JSON_TYPES[type(value)])
        for line in lines
        for name, value in dict(top_level_pairs(line) or []).items()
    ]
    assert_same_rows(infer_field_types(raw_df), expected_types)


@pytest.mark.parametrize("parse", [parse_events, parse_events_in_any_case])
def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark, parse):
    line = (
        '{"user_id": 0.12345678901234567890, "content_id": 1e999, "genre": -0, '
        '"device": [1.50, {"a": "2.50", "b": -1E2 }], "content_title": "3.10", "watch_seconds": 5}'
    )
    parsed_df = parse(make_dataframe(spark, "raw_line string", [(line,)]))
    assert collect_sorted_rows(
        parsed_df, "user_id", "content_id", "genre", "device", "content_title", "fault"
    ) == [
        (
            "0.12345678901234567890",
            "1e999",
            "-0",
            '[1.50,{"a":"2.50","b":-1E2}]',
            "3.10",
            None,
        )
    ]
