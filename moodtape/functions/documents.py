"""Strict parsing of JSON documents stored in a string column."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, when
from pyspark.sql.types import ArrayType, DataType

from moodtape.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "moodtape_end_of_document"


def parse_json_document(text: ColumnOrName, schema: DataType) -> Column:
    """Parse one JSON document with ``schema``; null if it is truncated, has trailing text or is not JSON.

    An object field of the wrong type becomes null without affecting the other fields. Plain ``from_json`` stops
    after the first value and skips malformed strings, so the text is parsed both as an array element and as an
    object member. Only a single well-formed value is valid in both positions.
    """
    elements = from_json(
        concat(lit("["), text, lit("]")), ArrayType(schema), _STRICT_JSON_OPTIONS
    )
    wrapped_object = concat(lit('{"skipped":'), text, lit(f',"{_END_SENTINEL}":true}}'))
    is_fully_parsed = from_json(
        wrapped_object, f"{_END_SENTINEL} boolean", _STRICT_JSON_OPTIONS
    )[_END_SENTINEL]
    return when(is_fully_parsed, get(elements, 0))
