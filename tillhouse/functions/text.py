"""String expressions: ASCII case folding and strict parsing of numbers, timestamps and JSON.

Spark's casts are lenient (``1e3``, ``2024-1-5``), so each parser validates the format first. Malformed input
returns null and never raises an error.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import TIMESTAMP, PRICE

_INTEGER_PATTERN = r"\A *([+-]?[0-9]+)(?:\.0+)? *\z"
# Digits after the third decimal place cannot affect a price rounded to cents.
_PRICE_PATTERN = r"\A *([+-]?[0-9]++(?:\.[0-9]{1,3})?)[0-9]* *\z"
_DATETIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TIMESTAMP_PATTERN = rf"\A *({_DATETIME_PATTERN}) *\z"
_FRACTIONAL_TIMESTAMP_PATTERN = rf"\A *({_DATETIME_PATTERN}(?:\.[0-9]{{1,6}})?) *\z"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    PRICE: _PRICE_PATTERN,
    TIMESTAMP: _TIMESTAMP_PATTERN,
}


def ascii_upper(text: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def try_parse_as(text: Column, dtype: str, whole_seconds: bool = True) -> Column:
    """Parse a string as the SQL type ``dtype``, returning null if it is empty, malformed or out of range.

    Timestamps may have fractional seconds only if ``whole_seconds`` is False.
    """
    if dtype == "string":
        return F.nullif(text, F.lit(""))
    pattern = (
        _FRACTIONAL_TIMESTAMP_PATTERN
        if dtype == TIMESTAMP and not whole_seconds
        else _PATTERNS_BY_TYPE[dtype]
    )
    # A mismatch yields an empty string. Convert it to null first, since a failed cast is far slower than casting null.
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast(dtype)


def parse_json_strict(text: Column) -> Column:
    """Parse a string as a variant, returning null unless it contains exactly one JSON value.

    Spark's parser ignores anything after the first value. Trailing content cannot be valid in both an array and an
    object, so parsing the string wrapped in each detects it.
    """
    parsed_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    parsed_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(
        parsed_array.isNotNull(), F.try_variant_get(parsed_object, "$.value", "variant")
    )


def get_json_integer(document: Column, field: str) -> Column:
    """Extract a top-level variant field, returning null unless it is an unquoted integer that fits in a bigint."""
    value = F.try_variant_get(document, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
