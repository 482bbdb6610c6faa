"""Helpers that prevent Spark from re-evaluating an expensive expression at every reference."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` only once.

    Spark does not eliminate common subexpressions inside a conditional branch.
    """
    return F.transform(F.array(expr), body)[0]


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters and field accesses reuse instead of recomputing.

    Predicate pushdown through a projection inlines the column's expression at every reference.
    ``explode`` acts as a barrier: a filter on its output cannot be pushed below the generator.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))
