"""Column expressions shared by the jobs."""

from biblioflow.functions.text import WHITESPACE_CLASS, strip_ws, blank_to_null, strip_to_null, split_words
from biblioflow.functions.parse import strict_int, strict_date, utc_iso_text, utc_timestamp_from_text
from biblioflow.functions.json import (
    parse_object,
    field,
    json_type,
    is_json_string,
    string_or_null,
    normalised_quantity,
    is_falsy_json,
)

__all__ = [
    "WHITESPACE_CLASS",
    "strip_ws",
    "blank_to_null",
    "strip_to_null",
    "split_words",
    "strict_int",
    "strict_date",
    "utc_iso_text",
    "utc_timestamp_from_text",
    "parse_object",
    "field",
    "json_type",
    "is_json_string",
    "string_or_null",
    "normalised_quantity",
    "is_falsy_json",
]
