"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_once(df: DataFrame) -> DataFrame:
    """Pass every row through a one-row generator so later filters stay above it.

    Catalyst pushes filters below projections by copying the projected
    expressions into the filter. Over JSON decoding that means parsing each
    value again for every pushed-down predicate. Predicates on a generator's
    output cannot move below the generator, so placing `inline(array(struct))`
    right after decoding keeps one parse per record. It works on streams too.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
