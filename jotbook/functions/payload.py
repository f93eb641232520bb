"""Parse raw JSON note bodies into typed payload columns.

A body is usable when it is a JSON object whose ``tags``, if present and not
null, is an array of strings. ``title`` and ``body`` take the string value;
any other JSON value becomes its compact JSON text; absent or null gives
NULL. Keys are case-sensitive and a repeated key keeps its last value.
Unknown keys (a client's ``id`` or timestamps) are ignored.

Unusable bodies are classified:

* ``empty``: NULL or only white space;
* ``json``: not valid JSON text (truncated, trailing garbage, ...);
* ``shape``: valid JSON that is not an object, or whose ``tags`` is not an
  array of strings.

All checks are Spark expressions. The body is parsed once into the typed
struct; the second parses (JSON validity, tag element types) run only
inside CASE branches reached by the few rows that need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only what the JSON standard allows; a repeated key keeps its last value.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BODY_SCHEMA = "array<struct<title:string,tags:variant,body:string>>"
_EXACT_SCHEMA = "array<struct<title:variant,body:variant>>"
# Could end the array around a body early, so that the rest goes unread.
_EARLY_END = r"\}\s*\]"
# Element texts that could have come from a non-string JSON value.
_NON_STRING_LOOKING = r"^(-?[0-9]|true$|false$|\{|\[)"
_FRACTION = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_BLANK = r"^\s*$"


def _in_array(raw: Column) -> Column:
    """The text as the only element of an array: what follows a JSON value is
    then an error, where the parser would ignore it at the end of a text."""
    return F.concat(F.lit("["), raw, F.lit("]"))


def is_json_text(raw: Column) -> Column:
    """True when ``raw`` is exactly one valid JSON value."""
    as_value = F.from_json(F.concat(F.lit('{"v":'), raw, F.lit("}")), "v string, _corrupt string",
                           {**_STRICT, "columnNameOfCorruptRecord": "_corrupt"})
    return (F.coalesce(F.size(F.from_json(_in_array(raw), "array<string>", _STRICT)) == 1, F.lit(False))
            & as_value.getField("_corrupt").isNull())


def _field(parsed: Column, raw: Column, name: str) -> Column:
    """A field's text. A number with a fraction would pass through a binary
    float on the way, so its text is taken from an exact parse."""
    text = parsed.getField(name)
    exact = F.from_json(_in_array(raw), _EXACT_SCHEMA, _STRICT)[0].getField(name)
    is_number = text.rlike(_FRACTION) & text.rlike("[.eE]")
    return F.when(is_number, F.coalesce(F.variant_get(exact, "$", "string"), text)).otherwise(text)


def with_body(df: DataFrame, raw_col: str, guard: Column | None = None) -> DataFrame:
    """Add ``title``, ``tags``, ``body`` and ``problem`` parsed from ``raw_col``.

    ``problem`` is NULL for a usable body, else ``empty``, ``json`` or
    ``shape``; the payload fields are NULL whenever ``problem`` is set. Rows
    where ``guard`` is false are not parsed and get NULL in all four.

    The parsed struct is its own column, so the parse runs once per row:
    the later steps only read its fields.
    """
    raw = F.col(raw_col)
    guard = F.lit(True) if guard is None else guard
    parsed, tags = F.col("_parsed"), F.col("_tags")
    variant = parsed.getField("tags")
    # Elements of other types become text too, so those that look like it are checked.
    odd = F.coalesce(tags.isNull() | F.exists(tags, lambda t: t.rlike(_NON_STRING_LOOKING)), F.lit(False))
    no_strings = F.when(variant.isNotNull() & odd, ~F.schema_of_variant(variant).isin(
        "ARRAY<STRING>", "ARRAY<VOID>", "VOID")).otherwise(F.lit(False))
    broken = parsed.isNull() | (raw.rlike(_EARLY_END) & ~is_json_text(raw))
    problem = (
        F.when(~guard, F.lit(None))
        .when(raw.isNull() | raw.rlike(_BLANK), F.lit("empty"))
        .when(broken, F.when(is_json_text(raw), F.lit("shape")).otherwise(F.lit("json")))
        .when(no_strings | F.exists(tags, lambda t: t.isNull()), F.lit("shape"))
    ).cast("string")
    ok = guard & F.col("problem").isNull()
    return (df.withColumn("_elements", F.when(guard, F.from_json(_in_array(raw), _BODY_SCHEMA, _STRICT)))
            .withColumn("_parsed", F.when(F.size("_elements") == 1, F.col("_elements")[0]))
            .withColumn("_tags", F.try_variant_get(variant, "$", "array<string>"))
            .withColumn("problem", problem)
            .withColumn("title", F.when(ok, _field(parsed, raw, "title")))
            .withColumn("tags", F.when(ok, tags))
            .withColumn("body", F.when(ok, _field(parsed, raw, "body")))
            .drop("_elements", "_parsed", "_tags"))


def project_payloads(df, keep=()):
    """Keep the three writable fields plus ``keep``; missing fields become NULL.

    A client can only set title, tags and body; anything else it sends
    (ids, timestamps) is dropped here.
    """
    cols = [F.col(c) for c in keep]
    for name, typ in (("title", "string"), ("tags", "array<string>"), ("body", "string")):
        cols.append(F.col(name) if name in df.columns else F.lit(None).cast(typ).alias(name))
    return df.select(*cols)
