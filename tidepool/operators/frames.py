"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(df: DataFrame, keep: list[str], **fields: Column) -> DataFrame:
    """Select ``keep`` and ``fields``, evaluating the fields exactly once
    per row.

    The fields are produced by a one-row generator.  The optimizer does not
    push a filter on generated columns below a generator, so a later
    ``where`` on a field (for example ``error IS NULL``) cannot copy the
    expensive expressions that compute it into the scan's filter.
    """
    row = F.struct(*[c.alias(name) for name, c in fields.items()])
    return df.select(*keep, F.inline(F.array(row)))
