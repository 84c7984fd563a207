"""Add columns without letting the optimiser inline and re-evaluate their expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream operators reuse the computed values.

    Predicate pushdown copies a projection's expressions into every filter pushed below it, which
    could, for example, parse each entry many times. A generator acts as an optimisation barrier.
    """
    aliased = [expr.alias(name) for name, expr in columns.items()]
    return rows.select("*", inline(array(struct(*aliased))))
