"""General-purpose column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    lower,
    regexp_replace,
    transform,
    trim,
    when,
    xxhash64,
)


def fold_text(text: Column) -> Column:
    """Trim spaces, collapse repeated spaces and lowercase. Accents and tabs are preserved."""
    collapsed = when(text.contains("  "), regexp_replace(text, " +", " ")).otherwise(
        text
    )
    return lower(trim(collapsed))


def row_hash(columns: Iterable[str | Column], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the given columns.

    Spark's hash skips nulls, so (1, null) and (null, 1) would collide without the null flags.
    """
    columns = list(columns)
    return xxhash64(lit(seed), *columns, *(isnull(column) for column in columns))


def prevent_inlining(expression: Column) -> Column:
    """Prevent Catalyst from inlining an expensive expression into downstream filters.

    Predicate pushdown duplicates every expression a filter depends on, which here would parse
    each row many times. A filter cannot be pushed below a generator whose output it uses.
    """
    return explode(array(expression))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and bind it for reuse in `body`.

    Spark does not eliminate common subexpressions inside a `when`. The body is interpreted
    instead of code-generated. That suits long, rarely taken branches, which would make the
    generated method too large for the JVM to optimize.
    """
    return transform(array(value), body)[0]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def first_match(cases: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true. Chain `otherwise` to set a default."""
    (label, condition), *rest = cases.items()
    expression = when(condition, label)
    for label, condition in rest:
        expression = expression.when(condition, label)
    return expression


def all_matches(cases: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose conditions are true, or an empty string if none."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in cases.items())
    )


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return F.sum(when(condition, value).otherwise(0))
