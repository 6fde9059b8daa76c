"""Column expressions that read fields out of a JSON payload.

A payload is parsed once into a VARIANT; every field is then a cheap path
lookup on it. VARIANT keeps JSON numbers as exact decimals, so an amount such
as 1234567890123456.78 survives, and a repeated key resolves to its last value
when ``spark.sql.variant.allowDuplicateKeys`` is on (see ``session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Stands behind a payload while it is parsed, since the parser passes over text
#: after a complete value. No payload carries this control character.
_MARK = "\u0000#"


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT holding it and a mark; NULL when it is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"\\u0000#"]')))


def is_complete(parsed: Column) -> Column:
    """True when the parsed text was exactly one JSON value."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == F.lit(_MARK), F.lit(False))


def is_object_text(text: Column | str) -> Column:
    """True when the text starts, after white space, with a JSON object."""
    return F.regexp_like(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")),
                         F.lit(r"^\s*\{"))


def field_text(variant: Column | str, key: str) -> Column:
    """A top-level field as text: strings as decoded text, numbers and objects
    as their JSON text; a missing key or a JSON null gives NULL."""
    return F.try_variant_get(variant, f"$[0].{key}", "string")


def has_number(text: Column, keys: list[str]) -> Column:
    """True when one of the keys may hold a number."""
    return F.coalesce(text.rlike(f'"(?:{"|".join(keys)})"\\s*:\\s*[-0-9]'), F.lit(False))


def number_as_written(text: Column, found: Column, key: str) -> Column:
    """``found``, the text of a field; for a number the digits of the payload, since a
    VARIANT tells 12.50 and 1e2 as 12.5 and 100.0."""
    written = F.regexp_extract(text, f'(?s).*"{key}"\\s*:\\s*(-?[0-9][-+.0-9eE]*)', 1)
    same = written.try_cast("double") == found.try_cast("double")
    return F.when(same, written).otherwise(found)


def value(variant: Column | str) -> Column:
    """The parsed payload itself, as a VARIANT."""
    return F.try_variant_get(variant, "$[0]", "variant")


def json_type(variant: Column) -> Column:
    """string, number, boolean, null, object or array; NULL for no value."""
    name = F.schema_of_variant(variant)
    return (
        F.when(name.startswith("OBJECT"), F.lit("object"))
        .when(name.startswith("ARRAY"), F.lit("array"))
        .when(name == "STRING", F.lit("string"))
        .when(name == "BOOLEAN", F.lit("boolean"))
        .when(name == "VOID", F.lit("null"))
        .when(name.isNotNull(), F.lit("number"))
    )


def cut(text: Column, width: int) -> Column:
    """Keep the first ``width`` characters, as a varchar(width) cast does."""
    return F.substring(text, 1, width)


def to_money(text: Column) -> Column:
    """Numeric text as DECIMAL(18,2), rounded half away from zero on the digits
    as written; NULL when the text is not a number or does not fit."""
    return text.try_cast("decimal(18,2)")


def to_wall_clock(text: Column) -> Column:
    """ISO-8601 date-time text as TIMESTAMP_NTZ. A zone suffix is ignored, so
    the wall-clock time is kept as written; NULL when it is not a valid time or
    lacks the month or day."""
    return F.when(text.rlike(r"^\s*\d+-\d+-\d"), text.try_cast("timestamp_ntz"))


def non_blank(text: Column) -> Column:
    """True when the text exists and is non-empty after trimming white space."""
    return F.coalesce(F.length(trim_space(text)) > 0, F.lit(False))


def trim_space(text: Column) -> Column:
    """Text with leading and trailing white space (Unicode included) removed."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
