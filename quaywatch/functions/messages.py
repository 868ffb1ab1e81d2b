"""Normalize edge-case JSON payloads so Spark's JSON reader can parse them completely and without precision loss.

Spark's reader limits nesting depth and the length of field names and numbers, fails on nested objects with
duplicate keys, and parses numbers with an exponent or many digits as doubles.
"""

from __future__ import annotations

import decimal
import json
import re
import sys
from collections.abc import Collection

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# This type fits every number in a simple or normalized payload and compares with integers without rounding.
EXACT_DECIMAL_TYPE = "decimal(36,18)"

_SAFE_PAYLOAD_LENGTH = 1000
_MAX_STRING_LENGTH = 1 << 20
_JSON_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]+|.', re.DOTALL)


def is_simple_payload(payload: str, fields: Collection[str]) -> Column:
    """Check that a payload is too short to hit parser limits, with no long numbers or nested values in `fields`.

    Unicode-escaped letters could encode a field name, so payloads containing them also need normalization.
    """
    edge_case_pattern = rf'[0-9](?:[0-9]{{18}}|[eE][+-]?[0-9]++\s*+[,}}])|"(?:{"|".join(fields)})"\s*+:\s*+[\[{{]|\\u00[5-7]'
    return F.expr(
        f"(octet_length({payload}) >= {_SAFE_PAYLOAD_LENGTH} OR {payload} RLIKE r'{edge_case_pattern}') IS NOT TRUE"
    )


def normalize_payload(payload: str, fields: Collection[str]) -> Column:
    """Return JSON with only `fields`, leaving their validity unchanged, or null if the payload is not a single object."""

    @F.arrow_udf("string")
    def normalize_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [_normalize_json(text, fields) for text in payloads.to_pylist()],
            pa.string(),
        )

    return normalize_batch(F.make_valid_utf8(payload))


def _normalize_json(payload: str, fields: Collection[str]) -> str | None:
    try:
        message = _parse_top_level(payload)
    except ValueError:
        return None
    if not isinstance(message, dict):
        return None
    return (
        "{"
        + ",".join(
            f'"{name}":{_format_json_value(message[name])}'
            for name in fields
            if name in message
        )
        + "}"
    )


def _parse_top_level(payload: str) -> object:
    """Parse JSON without recursion, validating nested objects and arrays and replacing them with empty lists."""
    stack = [[]]
    for token in _JSON_TOKEN_PATTERN.findall(payload):
        if token in ("[", "{"):
            stack.append([token])
        elif token in ("]", "}") and len(stack) > 2:
            _parse_json("".join(stack.pop()) + token)
            stack[-1].append("[]")
        else:
            stack[-1].append(token)
    if len(stack) > 2:
        raise ValueError("a nested value is not closed")
    return _parse_json("".join(token for tokens in stack for token in tokens))


def _parse_json(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is no JSON")

    # ROUND_05UP never rounds a fractional value to an integer, or onto or across a .5 boundary.
    parse_number = decimal.Context(
        prec=19, rounding=decimal.ROUND_05UP, Emin=0, Emax=12, traps=[]
    ).create_decimal
    return json.loads(
        text,
        parse_int=parse_number,
        parse_float=parse_number,
        parse_constant=reject_constant,
    )


def _format_json_value(value: object) -> str:
    if isinstance(value, decimal.Decimal):
        return f"{value:f}"
    return (
        "[]"
        if isinstance(value, str) and len(value) > _MAX_STRING_LENGTH
        else json.dumps(value)
    )
