"""Validation of JSON messages against schemas held in a registry table.

A registry table lists one row per field of a subject's schema version:
``(subject, version, field, type, required)`` with JSON Schema type names
``string``, ``number`` and ``integer``.  A subject's schema is a handful of
fields, so it is read once on the driver and compiled into column
expressions; the messages themselves are checked in one narrow pass with
no shuffle beyond message deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.functions.text import decode_utf8
from tidepool.operators.frames import bind
from tidepool.tables import MESSAGE_KEY

# A registered schema larger than this is not a record schema.
MAX_SCHEMA_FIELDS = 10_000
_SPARK_TYPES = {"string": "string", "number": "double", "integer": "bigint"}


def latest_schema(registry: DataFrame, subject: str) -> list[tuple[str, str, bool]]:
    """(field, type, required) of the subject's highest version."""
    of_subject = registry.where(F.col("subject") == subject)
    top = of_subject.agg(F.max("version")).first()[0]
    if top is None:
        raise ValueError(f"no schema registered for subject {subject!r}")
    rows = (of_subject.where(F.col("version") == top)
            .select("field", "type", "required").distinct()
            .limit(MAX_SCHEMA_FIELDS + 1).collect())
    if len(rows) > MAX_SCHEMA_FIELDS:
        raise ValueError(f"schema for {subject!r} has more than {MAX_SCHEMA_FIELDS} fields")
    return sorted((r["field"], r["type"], bool(r["required"])) for r in rows)


def schema_errors(parsed: Column, fields: list[tuple[str, str, bool]]) -> Column:
    """Sorted error list for a message parsed by ``parse_members``:
    ["bad_json"] when it is not a JSON object, else "missing:F" and "type:F"
    entries."""
    checks = []
    for name, type_name, required in fields:
        m = parsed[name]
        if required:
            checks.append(F.when(m.isNull(), F.lit(f"missing:{name}")))
        checks.append(F.when(m.isNotNull() & ~J.type_is(m, type_name), F.lit(f"type:{name}")))
    found = F.filter(F.array(*checks), lambda e: e.isNotNull()) if checks \
        else F.array().cast("array<string>")
    return F.when(~J.is_object_record(parsed), F.array(F.lit("bad_json"))).otherwise(F.array_sort(found))


def validate(messages: DataFrame, fields: list[tuple[str, str, bool]]) -> DataFrame:
    """Message position, the schema fields (values only when valid), valid
    and errors.  Each message is parsed once, keeping only schema fields."""
    names = [name for name, _, _ in fields]
    parsed = messages.select(*MESSAGE_KEY, J.parse_members(decode_utf8(F.col("value")), names).alias("_r"))
    checked = parsed.select(*MESSAGE_KEY, "_r", schema_errors(F.col("_r"), fields).alias("errors"))
    valid = F.size("errors") == 0
    values = {name: F.when(valid, F.variant_get(F.col("_r")[name], "$", _SPARK_TYPES.get(t, "string")))
              for name, t, _ in fields}
    return bind(checked, list(MESSAGE_KEY), **values, valid=valid, errors=F.col("errors"))


@dataclass(frozen=True)
class Field:
    """One declared member of a topic's record.

    ``type`` is ``string``, ``integer`` or ``number``.  An ``optional`` member
    may be absent and then takes ``default``; an explicit null needs
    ``nullable``.
    """

    type: str = "string"
    nullable: bool = False
    optional: bool = False
    default: str | int | float | None = None


def decode_records(messages: DataFrame, record: dict[str, Field],
                   keep: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """``keep``, the declared fields as typed columns, and ``error``.

    ``error`` is null for accepted messages, else the first of ``null_value``,
    ``bad_utf8``, ``bad_json`` (not exactly one JSON object), ``missing_field``
    and ``wrong_type`` that applies; rejected messages have null fields.
    Extra members are ignored.  The JSON is parsed once.
    """
    text = decode_utf8(F.col("value"))
    staged = messages.select(*keep, F.col("value").isNull().alias("_null"), text.alias("_text"))
    parsed = staged.select(*keep, "_null", F.col("_text").isNull().alias("_bad_utf8"),
                           J.parse_members(F.col("_text"), list(record)).alias("_r"))

    def typed(name: str) -> Column:
        return F.try_variant_get(F.col("_r")[name], "$", _SPARK_TYPES[record[name].type])

    def wrong(name: str, field: Field) -> Column:
        sent = F.col("_r")[name]
        fits = J.type_is(sent, field.type, *(["null"] if field.nullable else []))
        if field.type == "integer":  # whole numbers beyond 64 bits do not fit
            fits = fits & (typed(name).isNotNull() | J.type_is(sent, "null"))
        return sent.isNotNull() & ~fits

    missing = [F.col("_r")[name].isNull() for name, field in record.items() if not field.optional]
    error = (F.when(F.col("_null"), "null_value")
             .when(F.col("_bad_utf8"), "bad_utf8")
             .when(~J.is_object_record(F.col("_r")), "bad_json")
             .when(reduce(Column.__or__, missing, F.lit(False)), "missing_field")
             .when(reduce(Column.__or__, [wrong(*item) for item in record.items()]), "wrong_type"))
    checked = parsed.select(*keep, "_r", error.alias("error"))

    def value(name: str, field: Field) -> Column:
        sent = typed(name)
        if field.optional:
            default = F.lit(field.default).cast(_SPARK_TYPES[field.type])
            sent = F.when(F.col("_r")[name].isNull(), default).otherwise(sent)
        return F.when(F.col("error").isNull(), sent)

    return bind(checked, list(keep), **{name: value(name, field) for name, field in record.items()},
                error=F.col("error"))
