"""JSON helpers built on Spark's VARIANT type.

``from_json`` coerces numbers into string fields and cannot tell an absent
member from an explicit null, so record checks parse into VARIANT first and
ask each member for its JSON type.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def json_path(*names: str | int) -> str:
    """A VARIANT path such as ``$.a.b[0]`` for member names and indexes."""
    parts = ["$"]
    for n in names:
        if isinstance(n, int):
            parts.append(f"[{n}]")
        elif _IDENT.match(n):
            parts.append(f".{n}")
        else:
            parts.append("['" + n.replace("'", "\\'") + "']")
    return "".join(parts)


def last_member_counts() -> None:
    """Let objects repeat a member, as JSON parsers commonly do; the last one
    counts.  Spark otherwise fails the whole text around such an object.  This
    is a setting of the session, so every parser here makes it."""
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(text: Column) -> Column:
    """Text to VARIANT; null when the text is not JSON."""
    last_member_counts()
    return F.try_parse_json(text)


def member(v: Column, *path: str | int) -> Column:
    """The member at ``path`` as VARIANT: SQL null when absent, a VARIANT
    null when the JSON value is null."""
    return F.try_variant_get(v, json_path(*path), "variant")


def get(v: Column, *path: str | int, as_type: str = "string") -> Column:
    """The member at ``path`` cast to ``as_type``; null when absent, null or
    not castable."""
    return F.try_variant_get(v, json_path(*path), as_type)


# schema_of_variant names for each JSON Schema type.
_TYPE_PATTERNS = {
    "string": "STRING",
    "null": "VOID",
    "boolean": "BOOLEAN",
    "object": "OBJECT<.*",
    "array": "ARRAY<.*",
    "number": "BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\\(\\d+,\\d+\\)",
    "integer": "BIGINT|INT|SMALLINT|TINYINT|DECIMAL\\(\\d+,0\\)",
}
_FRACTIONAL = "^(DOUBLE|FLOAT|DECIMAL\\(\\d+,\\d+\\))$"


def type_is(v: Column, *types: str) -> Column:
    """True when the VARIANT value has one of the JSON Schema ``types``
    (``number`` includes integers; ``integer`` is any whole number, so 5.0
    counts).  False for an absent value.  The value's type name is computed
    once."""
    sch = F.schema_of_variant(v)
    pattern = "^(" + "|".join(_TYPE_PATTERNS[t] for t in types) + ")$"
    test = sch.rlike(pattern)
    if "integer" in types and "number" not in types:
        num = F.try_variant_get(v, "$", "double")
        test = test | (sch.rlike(_FRACTIONAL) & (num == F.floor(num)))
    return F.coalesce(test, F.lit(False))


def is_type(v: Column, type_name: str) -> Column:
    """True when the VARIANT value is of JSON Schema type ``type_name``."""
    return type_is(v, type_name)


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, object_type: str) -> Column:
    """``text`` parsed as ``object_type`` (a struct or map of VARIANT), or null
    unless it is exactly one standard JSON object.

    Spark's parser stops after the first value and ignores what follows.  So
    the text is parsed as the first of two array elements; the second holds
    a hash of the text and is found only if the first ends where the text does.
    """
    last_member_counts()
    mark = F.xxhash64(text).cast("string")
    pair = F.concat(F.lit("["), text, F.lit(',{"_end":"'), mark, F.lit('"}]'))
    parsed = F.from_json(pair, f"array<{object_type}>", _STRICT)

    def whole(p: Column) -> Column:
        end = F.get(p, F.lit(1))["_end"]
        return (F.size(p) == 2) & (F.variant_get(end, "$", "string") == mark)

    # The filter evaluates the parser once for the test and the result.
    return F.get(F.get(F.filter(F.array(parsed), whole), F.lit(0)), F.lit(0))


def parse_members(text: Column, names: list[str]) -> Column:
    """Parse a JSON object once, keeping only the named members as VARIANT.

    The result is null when the text is null or not exactly one standard
    JSON object.  A member is SQL null when absent and a VARIANT null when the
    JSON value is null.  Other members are skipped by the parser.
    """
    fields = ", ".join(f"`{n}`: variant" for n in [*names, "_end"])
    return parse_object(text, f"struct<{fields}>")


def is_object_record(parsed: Column) -> Column:
    """True when ``parse_members`` found a JSON object."""
    return parsed.isNotNull()


def one_member_object(name: Column, value: Column) -> Column:
    """A JSON object text with the single member ``name: value``."""
    return F.to_json(F.create_map(name, value))


def record_json(**fields: Column) -> Column:
    """JSON object text of the given fields, writing nulls as null."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]),
                     {"ignoreNullFields": "false"})
