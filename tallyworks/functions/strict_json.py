"""Strict, type-preserving parsing of JSON objects.

``from_json`` is too permissive for validation: it coerces the number ``12`` into a string field,
rounds decimals to doubles and ignores anything after the first value. This module prefixes every
JSON string, including keys, with a type tag before parsing, and quotes every float literal with a
different tag. Fields are then read as *tokens*: tagged text for a string, raw JSON for any other
value, and null for a null or missing field. The remaining functions decode these tokens.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tallyworks.functions.columns import let
from tallyworks.functions.json_outline import MAX_SAFE_LENGTH, SOURCE, TEXT, outlines
from tallyworks.operators.projection import with_column_once

# Possessive quantifiers and an optional closing quote prevent backtracking.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"?'
_FLOAT_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+[,\]}])"
)
_NEXT_FLOAT_PATTERN = rf'\G((?:"{_STRING_TAIL_PATTERN}|[^"0-9-]++|-?[0-9]++(?![.eE]))*+)({_FLOAT_PATTERN})'
_TAGGED_TOKEN_PATTERN = rf'"{SOURCE}([^"]*+)"|("){TEXT}({_STRING_TAIL_PATTERN})'
_SIGNED_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_object_tokens(
    df: DataFrame, json_col: str, fields: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct of tokens for the top-level ``fields``; null unless the input is one JSON object.

    Other fields are ignored, and duplicate keys use the last value. Only long inputs rejected by
    the JVM parser fall back to Python, to distinguish malformed JSON from JSON over parser limits.
    """
    tokens = _parse_object_tokens(_add_type_tags(F.col(json_col)), fields)
    needs_fallback = F.when(
        F.octet_length(json_col) > MAX_SAFE_LENGTH, tokens.isNull()
    ).otherwise(False)
    outline_df = df.filter(needs_fallback).withColumn(
        output_col, F.arrow_udf(outlines, "string")(json_col)
    )
    fallback_df = with_column_once(
        outline_df, output_col, _parse_object_tokens(F.col(output_col), fields)
    )
    return with_column_once(df.filter(~needs_fallback), output_col, tokens).union(
        fallback_df
    )


def is_string(token: Column) -> Column:
    """Return whether the token is a JSON string. Never null."""
    return token.startswith(TEXT).eqNullSafe(True)


def string_value(token: Column) -> Column:
    """Return the decoded value of a JSON string; null for any other token."""
    return F.when(token.startswith(TEXT), _strip_type_tag(token))


def plain_value(token: Column) -> Column:
    """Return the decoded value of a JSON string, or the raw JSON of any other token."""
    is_tagged = token.startswith(TEXT) | token.startswith(SOURCE)
    return F.when(is_tagged, _strip_type_tag(token)).otherwise(
        F.regexp_replace(token, _TAGGED_TOKEN_PATTERN, "$1$2$3")
    )


def integer_value(token: Column) -> Column:
    """Parse a 32-bit integer such as ``4``, ``4.0`` or ``"+4"``; null for any other token.

    Casting via double can lose precision, so the result must match the literal's significant digits.
    """
    text = string_value(token)
    literal = F.ltrim(token, F.lit(SOURCE))
    candidate = literal.try_cast("double").try_cast("int")
    is_exact = _significant_digits(literal) == _significant_digits(
        candidate.cast("string")
    )
    return F.when(text.rlike(_SIGNED_INTEGER_PATTERN), text.try_cast("int")).when(
        is_exact, candidate
    )


def is_array(token: Column) -> Column:
    """Return whether the token of a top-level field is a JSON array."""
    return token.startswith("[")


def array_tokens(token: Column) -> Column:
    """Return the element tokens of a top-level array field; null for any other token."""
    return F.from_json(F.when(is_array(token), token), "array<string>")


def _add_type_tags(text: Column) -> Column:
    tagged_json = F.regexp_replace(text, f'"({_STRING_TAIL_PATTERN})', f'"{TEXT}$1')
    with_quoted_floats = F.regexp_replace(
        tagged_json, _NEXT_FLOAT_PATTERN, f'$1"{SOURCE}$2"'
    )
    return F.when(text.rlike("[0-9][.eE]"), with_quoted_floats).otherwise(tagged_json)


def _parse_object_tokens(tagged_json: Column, fields: Sequence[str]) -> Column:
    # Wrap the input in an array that ends with a sentinel object. Its key is untagged, so no input
    # can forge it. The sentinel is the second element only if the input was exactly one value.
    envelope = F.concat(F.lit('{"items":['), tagged_json, F.lit(',{"end":""}]}'))
    tagged_keys = [TEXT + field for field in fields]
    item_schema = StructType(
        [StructField(key, StringType()) for key in [*tagged_keys, "end"]]
    )
    schema = (
        StructType().add("items", ArrayType(item_schema)).add("corrupt", StringType())
    )

    def unwrap(parsed: Column) -> Column:
        document = F.get(parsed["items"], 0)
        sentinel = F.get(parsed["items"], 1)
        is_object = (
            parsed["corrupt"].isNull()
            & document.isNotNull()
            & sentinel["end"].isNotNull()
        )
        return F.when(
            is_object, F.struct(*[document[TEXT + name].alias(name) for name in fields])
        )

    return let(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap)


def _strip_type_tag(token: Column) -> Column:
    return F.substr(token, F.lit(2))


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, "[eE].*|[-.]", ""), F.lit("0"))
