"""Strict JSON parsing expressions.

Spark's JSON reader is lenient: it accepts single quotes, ignores trailing content after the first value and coerces
any value to a string. These expressions accept only standard JSON and distinguish strings from other types.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Matches an object, array, boolean or number that has been coerced to a string.
_NON_STRING_PATTERN = r'\A(?:[{\[]|(?:true|false|"?-?Infinity"?|[-0-9][-+.0-9eE]*+)\z)'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
# Key and end marker of the wrapper array. Random, so that crafted input cannot close the array or inject another.
_SENTINEL = f"t{secrets.token_hex(12)}"


def parse_wrapped_json(text: Column, fields: Sequence[str]) -> Column:
    """Parse `text` as the first element of a sentinel-terminated array. Pass the result to `extract_single_object`.

    The sentinel is parsed as the second element only if `text` is one complete value with no trailing content.
    """
    fields_ddl = ", ".join(f"{name}: STRING" for name in (*fields, "end_of_text"))
    document = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"end_of_text":"{_SENTINEL}"}}]}}')
    )
    return F.from_json(
        document,
        f"{_SENTINEL} ARRAY<STRUCT<{fields_ddl}>>, unreadable STRING",
        _STRICT_JSON_OPTIONS,
    )


def extract_single_object(wrapped: Column) -> Column:
    """Return a struct of string fields if the wrapped text was exactly one JSON object, otherwise null."""
    items = wrapped[_SENTINEL]
    is_complete = (
        wrapped["unreadable"].isNull()
        & (F.size(items) == 2)
        & (F.get(items, 1)["end_of_text"] == _SENTINEL)
    )
    return F.when(is_complete, F.get(items, 0))


def is_string_or_null(document: Column, field: str, value: Column) -> Column:
    """Check whether `field`, already parsed as `value`, is a JSON string or null. Only ambiguous values are reparsed."""
    is_string = F.schema_of_variant(_parse_variant_field(document, field)).eqNullSafe(
        "STRING"
    )
    return F.when(value.rlike(_NON_STRING_PATTERN), is_string).otherwise(True)


def to_integer(document: Column, field: str, value: Column) -> Column:
    """Cast a number (truncated toward zero) or an integer string to BIGINT. Other values and overflows become null."""
    variant = _parse_variant_field(document, field)
    variant_type = F.schema_of_variant(variant)
    return (
        F.when(value.isNull() | value.rlike(_INTEGER_PATTERN), value.try_cast("bigint"))
        .when(variant_type.startswith("DECIMAL"), variant.try_cast("bigint"))
        .when(
            variant_type == "DOUBLE",
            variant.try_cast("decimal(38,18)").try_cast("bigint"),
        )
    )


def _parse_variant_field(document: Column, field: str) -> Column:
    return F.from_json(document, f"{field} VARIANT")[field]
