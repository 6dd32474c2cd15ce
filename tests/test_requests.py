"""Request decoding matches a strict reference decoder built on Python's JSON parser.

All request bodies are synthetic, and many are intentionally malformed.
"""

import json
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.operators.requests import REQUEST_KEYS, VALUE_COLUMNS, decode
from staycast.schema import NUMERIC_FEATURES
from tests.awkward_data import BODIES_EXCEEDING_PARSER_LIMITS, make_request_body
from tests.helpers import collect_rows, table

VALID_BODY = make_request_body()


def decode_strictly(body: str | None) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    null_values = [None] * len(REQUEST_KEYS)
    try:
        payload = json.loads(body, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        payload = None
    if not isinstance(payload, dict):
        return "bad_json", *null_values
    if not all(key in payload for key in REQUEST_KEYS):
        return "missing_key", *null_values
    numbers = [payload[name] for name in NUMERIC_FEATURES]
    if not all(
        isinstance(number, float) and math.isfinite(number) for number in numbers
    ):
        return "bad_value", *null_values
    state = payload["State"] if isinstance(payload["State"], str) else None
    area_code = (
        payload["Area_Code"] if isinstance(payload["Area_Code"], float) else None
    )
    return None, state, area_code, *numbers


def assert_decoded_strictly(spark, bodies) -> None:
    decoded = decode(table(spark, "body string", [(body,) for body in bodies]))
    rows = collect_rows(decoded.select("body", "error", *VALUE_COLUMNS))
    assert len(rows) == len(bodies)
    for body, *actual in rows:
        assert tuple(actual) == decode_strictly(body), body


def test_decodes_all_value_types_for_each_field_type(spark):
    values = [
        *"0 -0.0 408.0 4.08e2 1E+2 1e308 1e999 -1e999 1e-999 5e-324 9007199254740993".split(),
        *"01 +1 1. .5 0x1F 1d NaN Infinity -Infinity nul True true false null [] {} [1]".split(),
        *[
            '"1"',
            '"NaN"',
            '""',
            '"null"',
            '"\\u0043A"',
            '"\\ud83d\\ude00"',
            '"\\x"',
            '"\t"',
            "'a'",
        ],
        *["0.1234567890123456789012345678901234567", "9" * 60, '"a\\"b\\\\ \\n"'],
        '{"deep": {"x": 1, "x": 2}, "Day_Calls": 7}',
    ]
    members = [
        f'"{k}": {v}'
        for k in ("State", "Area_Code", "Day_Mins", "Extra")
        for v in values
    ]
    appended = [f"{VALID_BODY[:-1]}, {member}}}" for member in members]
    prepended = [f"{{{member}, {VALID_BODY[1:]}" for member in members]
    assert_decoded_strictly(spark, appended + prepended)


def test_allows_only_whitespace_around_json_object(spark):
    suffixes = [
        " \r\n\t",
        *"x]},",
        ",1",
        VALID_BODY,
        f",{VALID_BODY}",
        ',{"State":0}]',
        "/**/",
        "\0",
    ]
    bodies = [VALID_BODY + suffix for suffix in suffixes] + [
        prefix + VALID_BODY for prefix in " [\ufeff\f"
    ]
    assert_decoded_strictly(
        spark, [*bodies, None, "", " ", "null", "1", '"{}"', f"[{VALID_BODY}]"]
    )


def test_truncated_and_corrupted_requests(spark):
    truncated = [VALID_BODY[:i] for i in range(len(VALID_BODY))]
    corrupted = [VALID_BODY[:i] + VALID_BODY[i + 1 :] for i in range(len(VALID_BODY))]
    escaped_key = VALID_BODY.replace("State", "\\u0053tate")
    large_body = make_request_body(Note="x" * 10**6)
    assert_decoded_strictly(spark, [*truncated, *corrupted, escaped_key, large_body])


def test_requests_exceeding_fast_parser_limits(spark):
    bodies = BODIES_EXCEEDING_PARSER_LIMITS
    truncated = [body[:-2] for body in bodies]
    corrupted = [
        body.replace("[]", "[,]").replace("0000", "00 0", 1) for body in bodies
    ]
    missing_key = [body.replace('"State"', '"state"') for body in bodies]
    assert {decode_strictly(body)[0] for body in bodies} == {None}
    assert_decoded_strictly(spark, [*bodies, *truncated, *corrupted, *missing_key])


def test_decodes_deeply_nested_json_without_changing_session_config(spark):
    body = f'{VALID_BODY[:-1]}, "Extra": {"[" * 100_000}{"]" * 100_000}}}'
    (row,) = collect_rows(decode(table(spark, "body string", [(body,)])).drop("body"))
    assert row == decode_strictly(VALID_BODY)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_random_mutations_near_nested_values_and_duplicate_keys(spark):
    rng = random.Random(1)
    valid_bodies = [
        make_request_body(
            State=["CA", {"a": [1, 2]}], Area_Code={"k": "v"}, Extra={"x": [1, "a"]}
        ),
        '{"State":"x","Day_Mins":[1,{"b":"c"}],' + VALID_BODY[1:],
        VALID_BODY[:-1] + ',"State":"NY","Area_Code":[4]}',
    ]
    tokens = [*'{}[]",:\\ \n\t0.-eu', "", "\\u", "null", "NaN"]
    bodies = [
        f'{{}}],"items":[{VALID_BODY}',
        f'{{}}],"items":[{{}},{VALID_BODY}',
        f'{VALID_BODY}],"other":[{{}}',
    ]
    for body in rng.choices(valid_bodies, k=5000):
        offset = rng.randrange(-40, 60) % len(body)
        bodies.append(
            body[:offset] + rng.choice(tokens) + body[offset + rng.randrange(3) :]
        )
    assert_decoded_strictly(spark, bodies)


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(), inner, max_size=3),
    max_leaves=4,
)
KEYS = st.sampled_from([*REQUEST_KEYS, "state", "Note"])
CHANGES = st.dictionaries(KEYS, JSON_VALUES, max_size=2)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(CHANGES, min_size=30, max_size=30))
def test_arbitrary_values(spark, changes):
    assert_decoded_strictly(spark, [make_request_body(**change) for change in changes])
