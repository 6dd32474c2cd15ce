"""Fallback parser for request bodies that Spark's JSON parser rejects.

Spark also rejects valid JSON that is nested too deeply, has very long numbers, keys or strings,
or has duplicate keys inside a value. This parser is equally strict but has none of those limits.
"""

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[][{}])')


def parse_json_fields(
    body: Column, string_keys: Sequence[str], numeric_keys: Sequence[str]
) -> Column:
    """Parse ``body`` into a struct of ``has_keys`` and key values, or null if not a JSON object.

    Values with the wrong JSON type for their key become null. Field names are lowercased.
    """
    key_types = dict.fromkeys(string_keys, str) | dict.fromkeys(numeric_keys, float)
    fields = {
        key.lower(): pa.string() if key in string_keys else pa.float64()
        for key in key_types
    }
    result_type = pa.struct({"has_keys": pa.bool_()} | fields)
    splitter = _STRING_OR_BRACKET

    # These functions are nested so they are pickled by value with the task.
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def parse(text: str, decoder: json.JSONDecoder) -> object:
        """Parse JSON, validating each nested container and replacing it with ``[]`` to cap depth."""
        stack = [[]]
        for token in splitter.split(text):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                decoder.decode("".join(stack.pop()))
                stack[-1].append("[]")
        return decoder.decode("".join(stack[0] + stack[1])) if len(stack) == 2 else None

    def extract_fields(text: str | None, decoder: json.JSONDecoder) -> tuple | None:
        try:
            payload = text and parse(text, decoder)
        except ValueError:
            return None
        if not isinstance(payload, dict):
            return None
        values = (
            payload[key] if type(payload.get(key)) is expected else None
            for key, expected in key_types.items()
        )
        sanitized = (
            v.encode(errors="replace") if isinstance(v, str) else v for v in values
        )
        return key_types.keys() <= payload.keys(), *sanitized

    @arrow_udf(from_arrow_type(result_type))
    def parse_json_udf(bodies: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_int=float, parse_constant=reject_constant)
        return pa.array(
            [extract_fields(text, decoder) for text in bodies.to_pylist()], result_type
        )

    return parse_json_udf(make_valid_utf8(body))
