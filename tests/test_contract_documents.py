"""Tests for JSON ingestion against Python's parser. All payloads, valid or not, are synthetic."""

import json
import random
import re
from decimal import Decimal
from itertools import chain

import pytest

from tallyworks.functions.json_outline import build_outline
from tallyworks.plans.contracts.documents import FIELDS, parse_documents

VALID_CONTRACT = '{"name": "orders", "owner": "a \\"b\\"", "sla_hours": 4, "columns": ["id", 7, {"k": []}]}'
SLA_LITERALS = """
    4 4.0 4e0 40e-1 4.5 0 -0 -1 -1.0 2147483647 2147483648 -2147483649 1e400 99999999999999999999
    "4" "+4" "-4" "004" "4.0" "" "+" "4h" "４" "2147483648" "4\\n" true null [4] {} NaN 04 +4 .5
""".split()
STRUCTURE_VARIANTS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        "{",
        f"[{VALID_CONTRACT}]",
        f" \n{VALID_CONTRACT}\t",
    ),
    *(
        VALID_CONTRACT + suffix
        for suffix in (
            "x",
            ",",
            "}",
            VALID_CONTRACT,
            f",{VALID_CONTRACT}",
            ',{"end":""}]}',
            "]}",
        )
    ),
    VALID_CONTRACT.replace('"', "'"),
    VALID_CONTRACT.replace('"name"', "name"),
    VALID_CONTRACT.replace('"name"', '"Name"'),
    VALID_CONTRACT.replace('"name"', '"n\\u0061me"'),
    VALID_CONTRACT.replace('"orders"', "12"),
    VALID_CONTRACT.replace('"orders"', '"#\\u00e9\\ud83d\\uded2\\\\"'),
    VALID_CONTRACT.replace("orders", "raw\nline"),
    VALID_CONTRACT.replace("{", '{"name": 1, "name": null, ', 1),
    VALID_CONTRACT[:-1] + ', "name": "later"}',
    VALID_CONTRACT[:-1] + ', "name": null}',
    VALID_CONTRACT[:-1] + ', "columns": "[1]"}',
    VALID_CONTRACT[:-1] + ', "columns": []}',
    VALID_CONTRACT[:-1] + ', "columns": [null, [1], {"a": 1, "a": 2}]}',
    VALID_CONTRACT[:-1] + ', "extra": {"name": 1}, "end": "", "corrupt": 1}',
    VALID_CONTRACT[:-1]
    + ', "columns": ["7", 7, true, 0.10, {"#": "=1", "n": [1e2, "\\"#"]}]}',
    VALID_CONTRACT[:-1] + ", 1.5: 2}",
    VALID_CONTRACT[:-1] + ",}",
    VALID_CONTRACT[:-1] + " /* note */}",
    VALID_CONTRACT.replace("orders", 'long \\" ' * 50_000),
]
NEAR_INTEGER_LITERALS = [
    "4.0000000000000000001",
    "2147483647.00000001",
    "1e-400",
    "3.99999999999999999999",
]
SLA_LITERALS += [*NEAR_INTEGER_LITERALS, "0.0", "0e9", "0.04e2", "1.5.5", "1."]
SLA_LITERALS += ["4." + "0" * 1100, "7" * 1100]
DEEPLY_NESTED_JSON = "[" * 1100 + "]" * 1100
OVER_LIMIT_PAYLOADS = [
    VALID_CONTRACT[:-1] + f", {extra_fields}}}{suffix}"
    for extra_fields in (
        '"big": ' + "9" * 1100,
        f'"{"k" * 60_000}": true',
        f'"other": {DEEPLY_NESTED_JSON}, "columns": [1.50, "id", null, {{"a": [false]}}]',
        f'"other": {DEEPLY_NESTED_JSON[1:]}',
        f'"other": {DEEPLY_NESTED_JSON}, "sla_hours": [4]',
        f'"other": {DEEPLY_NESTED_JSON}, "sla_hours": true, "name": 7',
    )
    for suffix in ("", " ", "x")
]


def refuse(constant):
    raise ValueError(constant)


def parse_json_exact(text):
    return json.loads(
        text, parse_constant=refuse, parse_float=Decimal, parse_int=Decimal
    )


def to_int_or_none(value):
    if isinstance(value, str) and re.fullmatch("[+-]?[0-9]+", value):
        value = Decimal(value)
    if isinstance(value, Decimal) and -(2**31) <= value < 2**31 and value == int(value):
        return int(value)
    return None


def verdict(payload):
    """Return the expected validation errors and typed fields for a single payload."""
    try:
        document = parse_json_exact(payload or "")
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return ["corrupt"], None, None, None, None

    raw_values = [document.get(field) for field in FIELDS]
    typed_values = [*raw_values[:2], to_int_or_none(raw_values[2]), raw_values[3]]
    errors = []
    for field, raw, value, expected_type in zip(
        FIELDS, raw_values, typed_values, (str, str, int, list), strict=True
    ):
        if raw is None:
            errors.append(f"{field} required")
        elif not isinstance(value, expected_type):
            errors.append(f"{field} wrong type")
        elif expected_type is int and value <= 0:
            errors.append("sla_hours must be above 0")
    if errors:
        return errors, None, None, None, None
    return [], *typed_values


def damaged(count):
    rng = random.Random(3)
    for _ in range(count):
        characters = list(VALID_CONTRACT)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(characters))
            characters[pos : pos + rng.randint(0, 2)] = rng.choice(
                ['"', "", *"\\{}[],:# 1-.e"]
            )
        yield "".join(characters)


PAYLOADS = {
    "layouts": STRUCTURE_VARIANTS,
    "numbers": [VALID_CONTRACT.replace("4", literal) for literal in SLA_LITERALS],
    "damaged": list(damaged(3000)),
    "beyond_limits": OVER_LIMIT_PAYLOADS,
}


@pytest.mark.parametrize("kind", PAYLOADS)
def test_parse_documents_matches_strict_reference_parser(table, kind):
    documents = table([(payload,) for payload in PAYLOADS[kind]], "payload string")
    parsed = parse_documents(documents).collect()

    assert len(parsed) == len(PAYLOADS[kind])
    for payload, accepted, *result, columns, string_flags in parsed:
        entries = columns and [
            entry if is_string else parse_json_exact(entry or "null")
            for entry, is_string in zip(columns, string_flags, strict=True)
        ]
        assert (*result, entries) == verdict(payload), payload
        assert accepted == (result[0] == [])


def test_preserves_deeply_nested_column_entry(table):
    nested = "[" * 50_000 + "]" * 50_000
    documents = table(
        [(VALID_CONTRACT[:-1] + f', "columns": ["id", {nested}]}}',)], "payload string"
    )
    assert parse_documents(documents).first().columns == ["id", nested]


def test_build_outline_accepts_same_objects_as_reference_parser():
    for payload in filter(None, chain(*PAYLOADS.values())):
        is_object = (build_outline(payload) or "").startswith("{")
        assert is_object == (verdict(payload)[0] != ["corrupt"]), payload
