"""Coercion of JSON values to declared column types.

Every rule here is a Spark column expression over one JSON value held as a
``variant`` (the message is parsed once; each declared field keeps its exact JSON
type: text, integer, fraction, boolean, null, object or array).  Nothing leaves
the JVM, so the rules run inside whole-stage code generation.

The rules are the engine's lenient reading of loosely typed producers:

* integers (``int`` and ``long``): JSON integers in range; fractions truncate
  toward zero; text holding a number, with thousands commas removed, reads the
  same way; ``true``/``false`` read as 1/0; anything else is null.
* ``double`` and ``float``: numbers, or text holding a number with commas removed.
* ``boolean``: ``true``, 1, and the texts ``true``, ``1``, ``Y``, ``T`` are true;
  ``false``, any other number, and ``false``, ``0``, ``N``, ``F`` are false; other
  text is null.
* ``date``: text ``yyyy-MM-dd``, the date of ``yyyy-MM-dd HH:mm:ss``, or a JSON
  integer taken as epoch milliseconds (UTC date).
* text: JSON text as is; other values as their compact JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used to read numbers before narrowing to an integer type: 20
# integer digits cover every 64-bit value, and 18 fraction digits keep the
# truncating cast that follows exact for any fraction a producer writes.
_WIDE_DECIMAL = "decimal(38,18)"

_TRUE_TEXT = ["true", "1", "Y", "T"]
_FALSE_TEXT = ["false", "0", "N", "F"]


def json_kind(v: Column) -> Column:
    """The JSON type of a variant: string, number, boolean, null, object or array.

    A SQL null (absent key) gives a SQL null.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def _as_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _numeric_text(v: Column, kind: Column) -> Column:
    """Text of a number, of a numeric string (commas removed) or of a boolean as 1/0."""
    return (
        F.when(kind == "number", _as_text(v))
        .when(kind == "string", F.regexp_replace(_as_text(v), ",", ""))
        .when(kind == "boolean", F.when(F.try_variant_get(v, "$", "boolean"), F.lit("1")).otherwise(F.lit("0")))
    )


def to_integral(v: Column, sql_type: str = "int", kind: Column | None = None) -> Column:
    """Integer rule for ``int`` (``sql_type='int'``) or ``long`` (``'bigint'``)."""
    # Text to a wide decimal, then a truncating cast that is null out of range.
    # (Reading the number through its text is faster than a variant cast.)
    kind = json_kind(v) if kind is None else kind
    return _numeric_text(v, kind).try_cast(_WIDE_DECIMAL).try_cast(sql_type)


def to_int(v: Column, kind: Column | None = None) -> Column:
    return to_integral(v, "int", kind)


def to_long(v: Column, kind: Column | None = None) -> Column:
    return to_integral(v, "bigint", kind)


def to_fractional(v: Column, sql_type: str = "double", kind: Column | None = None) -> Column:
    """Number rule for ``double`` or ``float``: numbers or numeric text, else null."""
    kind = json_kind(v) if kind is None else kind
    txt = F.when(kind == "number", _as_text(v)).when(
        kind == "string", F.regexp_replace(_as_text(v), ",", "")
    )
    # Only plain decimal or exponent notation counts as a number; words such as
    # NaN or Infinity that a double cast would accept are other text.
    ok = txt.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    number = F.when(ok, txt.try_cast("double")).try_cast(sql_type)
    return F.when(F.abs(number) < F.lit(float("inf")), number)  # beyond the type's range


def to_double(v: Column, kind: Column | None = None) -> Column:
    return to_fractional(v, "double", kind)


def to_float(v: Column, kind: Column | None = None) -> Column:
    return to_fractional(v, "float", kind)


def to_boolean(v: Column, kind: Column | None = None) -> Column:
    kind = json_kind(v) if kind is None else kind
    text = _as_text(v)
    return (
        F.when(kind == "boolean", F.try_variant_get(v, "$", "boolean"))
        .when(kind == "number", F.coalesce(F.try_variant_get(v, "$", _WIDE_DECIMAL) == F.lit(1), F.lit(False)))
        .when(kind == "string", F.when(text.isin(_TRUE_TEXT), F.lit(True)).when(text.isin(_FALSE_TEXT), F.lit(False)))
    )


def to_date(v: Column, kind: Column | None = None) -> Column:
    kind = json_kind(v) if kind is None else kind
    txt = _as_text(v)
    from_text = F.coalesce(
        F.when(txt.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(txt, "yyyy-MM-dd")),
        # A valid date-time gives its date part, whatever the session time zone.
        F.when(
            txt.rlike(r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"),
            F.try_to_date(F.substring(txt, 1, 10), "yyyy-MM-dd"),
        ),
    )
    millis = F.try_variant_get(v, "$", "bigint")
    is_integer = (kind == "number") & (F.try_variant_get(v, "$", _WIDE_DECIMAL) == millis)
    # Epoch milliseconds to a UTC calendar day, independent of the session zone.
    from_millis = F.date_from_unix_date(F.floor(millis / F.lit(86_400_000)).try_cast("int"))
    return F.when(kind == "string", from_text).when(is_integer, from_millis)


def to_text(v: Column) -> Column:
    """Text rule for values inside lists and maps (top-level text uses the parser)."""
    return F.when(~F.is_variant_null(v), _as_text(v))


def to_object(v: Column) -> Column:
    """Keep any JSON value as a variant; JSON null becomes SQL null."""
    return F.when(~F.is_variant_null(v), v)


def _array_of_variants(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _map_of_variants(v: Column) -> Column:
    m = F.try_variant_get(v, "$", "map<string,variant>")
    return F.when(F.size(m) > 0, m)


def to_int_array(v: Column) -> Column:
    return F.transform(_array_of_variants(v), lambda e: to_int(e))


def to_text_array(v: Column) -> Column:
    return F.transform(_array_of_variants(v), lambda e: to_text(e))


def to_text_map(v: Column) -> Column:
    return F.transform_values(_map_of_variants(v), lambda k, e: to_text(e))


def to_int_map(v: Column) -> Column:
    return F.transform_values(_map_of_variants(v), lambda k, e: to_int(e))


def to_object_map(v: Column) -> Column:
    return _map_of_variants(v)


def to_text_map_array(v: Column) -> Column:
    def element(e: Column) -> Column:
        m = F.try_variant_get(e, "$", "map<string,variant>")
        return F.transform_values(m, lambda k, x: to_text(x))

    return F.transform(_array_of_variants(v), element)


def _written_differently(v: Column) -> Column:
    """Whether a variant's text can differ from the text in the message: objects
    lose their key order, and fractions their trailing zeros."""
    return ~F.schema_of_variant(v).isin("STRING", "BOOLEAN", "VOID", "BIGINT")


def _any_written_differently(values: Column) -> Column:
    return F.coalesce(F.exists(values, _written_differently), F.lit(False))


def text_as_written(message: Column, name: str, token: str, v: Column, typed: Column) -> Column:
    """Texts of a list or map field as the message writes them.

    ``typed`` is the field by the rules above.  Only messages in which it may
    differ from what they hold are parsed again, with the field's own type.
    """
    def again(sql_type: str) -> Column:
        return F.from_json(message, f"`{name}` {sql_type}")[name]

    if token == "array<string>":
        return F.when(_any_written_differently(_array_of_variants(v)), again("array<string>")).otherwise(typed)
    if token == "map<string,string>":
        return F.when(_any_written_differently(F.map_values(_map_of_variants(v))), again("map<string,string>")).otherwise(typed)
    values = F.flatten(F.filter(
        F.transform(_array_of_variants(v), lambda e: F.map_values(F.try_variant_get(e, "$", "map<string,variant>"))),
        lambda e: e.isNotNull()))
    maps = F.transform(again("array<string>"), lambda text, i: F.when(
        F.get(typed, i).isNotNull(), F.from_json(text, "map<string,string>")))
    return F.when(_any_written_differently(values), maps).otherwise(typed)


def to_null(v: Column) -> Column:
    return F.lit(None).cast("void")


# Tokens whose rule depends on the JSON kind of the value itself; the kind can
# be computed once beforehand and passed in.
SCALAR_TOKENS = ("int", "long", "double", "float", "boolean", "date")

# Tokens whose elements are texts.
TEXT_TOKENS = ("array<string>", "map<string,string>", "array<map<string,string>>")

# Token -> rule over a variant value.  ``string`` is absent on purpose: text
# fields are read directly by the JSON parser, which keeps nested values as
# their original compact text.
RULES = {
    "int": to_int,
    "long": to_long,
    "double": to_double,
    "float": to_float,
    "boolean": to_boolean,
    "date": to_date,
    "null": to_null,
    "object": to_object,
    "array<int>": to_int_array,
    "array<string>": to_text_array,
    "map<string,string>": to_text_map,
    "map<string,int>": to_int_map,
    "map<string,object>": to_object_map,
    "array<map<string,string>>": to_text_map_array,
}
