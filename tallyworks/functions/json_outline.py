"""Fallback parser for the rare valid JSON that exceeds the limits of Spark's parser.

Spark rejects numbers over 1,000 digits, keys over 50,000 characters and nesting over 1,000 levels
deep. An *outline* is a rewritten document that preserves the top two levels within those limits.
"""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Type tags prefixed to outline strings: TEXT for JSON strings, SOURCE for raw JSON.
TEXT, SOURCE = "#", "="
# Inputs up to this length cannot hit a parser limit.
MAX_SAFE_LENGTH = 990

_TOKEN_RE = re.compile(
    r"""[ \t\n\r]* (?:
        (?P<string> "(?: [^"\\\x00-\x1f] | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4} )*" )
      | (?P<scalar> -?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)? | true | false | null )
      | (?P<mark> . | \Z ) )""",
    re.VERBOSE,
)
_VALUE_START_TOKENS = frozenset({"string", "scalar", "{", "["})
_MAX_OUTLINE_DEPTH = 2
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


def build_outline(text: str) -> str | None:
    """Iteratively build the outline of a single strict JSON value; return None for other input."""
    parts = []
    bracket_stack = []
    allowed_types = _VALUE_START_TOKENS
    for match in _TOKEN_RE.finditer(text):
        token_type = match.lastgroup
        token = match[token_type]
        start = match.start(token_type)
        if token_type == "mark":
            token_type = token
        elif token_type == "string" and "key" in allowed_types:
            token_type = "key"
        if token_type not in allowed_types:
            return None

        is_closing = token_type in _CLOSING_BRACKETS.values()
        if is_closing:
            start = bracket_stack.pop()
        if len(bracket_stack) == _MAX_OUTLINE_DEPTH and is_closing:
            parts.append(_tag_scalar("scalar", text[start : match.end()]))
        elif (
            len(bracket_stack) + (token_type in _CLOSING_BRACKETS) <= _MAX_OUTLINE_DEPTH
        ):
            parts.append(_tag_scalar(token_type, token))
        if token_type in _CLOSING_BRACKETS:
            bracket_stack.append(start)
        allowed_types = _allowed_next_tokens(
            token_type, text[bracket_stack[-1]] if bracket_stack else None
        )
    return "".join(parts)


def outlines(texts: pa.Array) -> pa.Array:
    """Apply :func:`build_outline` to each string in an Arrow array."""
    return pa.array(
        [text and build_outline(text) for text in texts.to_pylist()], pa.string()
    )


def _tag_scalar(token_type: str, token: str) -> str:
    if token_type == "key" and len(token) > MAX_SAFE_LENGTH:
        return '""'
    if token_type in ("key", "string"):
        return f'"{TEXT}{token[1:]}'
    return (
        json.dumps(SOURCE + token)
        if token_type == "scalar" and token != "null"
        else token
    )


def _allowed_next_tokens(token_type: str, open_bracket: str | None) -> frozenset[str]:
    member_starts = frozenset({"key"}) if open_bracket == "{" else _VALUE_START_TOKENS
    if token_type in _CLOSING_BRACKETS:
        return member_starts | {_CLOSING_BRACKETS[token_type]}
    terminators = frozenset(
        {",", _CLOSING_BRACKETS[open_bracket]} if open_bracket else {""}
    )
    return {",": member_starts, ":": _VALUE_START_TOKENS, "key": frozenset(":")}.get(
        token_type, terminators
    )
