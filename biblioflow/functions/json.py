"""JSON field access on untrusted payloads.

Payloads are parsed once into a VARIANT with ``try_parse_json``.  That
keeps the distinctions the rules need and that ``from_json`` loses: an
absent key versus JSON ``null``, ``2.7`` versus ``"2.7"``, ``true`` versus
``1``.  ``try_parse_json`` rejects a document that repeats a key, at any
depth, so such a payload counts as unreadable.  It overlooks text after
the document, so the text is parsed as the first of two array elements.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from biblioflow.functions.parse import strict_int
from biblioflow.functions.text import strip_ws

# Type names schema_of_variant gives to JSON numbers.
_NUMERIC_TYPES = "^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"

# JSON white space before the first token of a document.
_OBJECT_START = "^[ \\t\\n\\r]*\\{"
_EMPTY_OBJECT = "^[ \\t\\n\\r]*\\{[ \\t\\n\\r]*\\}[ \\t\\n\\r]*$"


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is one JSON object without repeated keys and nothing after it, else NULL.

    The second element is a hash of the text: it is only found where it
    belongs if the first element took up the whole text.  The object is
    taken by its place, not by a branch: Spark parses the text again for
    what stands in a branch.
    """
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.try_variant_get(both, "$[1]", "bigint") == mark
    return F.get(F.array(F.try_variant_get(both, "$[0]", "variant")), F.when(whole & text.rlike(_OBJECT_START), 0))


def is_empty_object_text(text: Column) -> Column:
    """True when the (already valid) document is ``{}``."""
    return text.rlike(_EMPTY_OBJECT)


def field(v: Column, name: str) -> Column:
    """Top-level field ``name`` of an object VARIANT; SQL NULL when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_type(fv: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), ARRAY<...> or OBJECT<...>; NULL when absent."""
    return F.schema_of_variant(fv)


def is_json_string(fv: Column, t: Column | None = None) -> Column:
    """True when the value is a JSON string (``t``: its type name, when already computed)."""
    t = json_type(fv) if t is None else t
    return F.coalesce(t == "STRING", F.lit(False))


def is_json_number(fv: Column, t: Column | None = None) -> Column:
    t = json_type(fv) if t is None else t
    return F.coalesce(t.rlike(_NUMERIC_TYPES), F.lit(False))


def string_or_null(fv: Column, t: Column | None = None) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(is_json_string(fv, t), F.try_variant_get(fv, "$", "string"))


def is_falsy_json(fv: Column) -> Column:
    """True for ``null``, ``""``, a numeric zero, ``false``, ``[]`` and ``{}``.

    A single space is a non-empty string and is not falsy.  An absent field
    (SQL NULL) gives NULL, so callers test absence first.
    """
    t = json_type(fv)
    return (
        (t == "VOID")
        | ((t == "STRING") & (F.try_variant_get(fv, "$", "string") == ""))
        | (is_json_number(fv) & (F.try_variant_get(fv, "$", "double") == 0))
        | ((t == "BOOLEAN") & ~F.try_variant_get(fv, "$", "boolean"))
        | (t.startswith("ARRAY") & (F.array_size(F.try_variant_get(fv, "$", "array<variant>")) == 0))
        | (t == "OBJECT<>")
    )


def normalised_quantity(fv: Column, t: Column | None = None) -> Column:
    """Loan or return quantity as BIGINT, at least 1.

    A JSON number is truncated toward zero.  A JSON string counts when,
    stripped of white space, it is an optional sign then digits.  Anything
    else, an absent value, a result below 1 or one beyond BIGINT gives 1.
    """
    t = json_type(fv) if t is None else t
    as_number = F.when(is_json_number(fv, t), F.try_variant_get(fv, "$", "bigint"))
    as_text = F.when(is_json_string(fv, t), strict_int(strip_ws(F.try_variant_get(fv, "$", "string")), "bigint"))
    one = F.lit(1).cast("bigint")
    return F.greatest(F.coalesce(as_number, as_text, one), one)
