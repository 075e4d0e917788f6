"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value


def or_default(value: ColumnOrName, default: object) -> Column:
    """Replace nulls with a literal default."""
    return F.coalesce(value, F.lit(default))


def null_as_false(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false."""
    return or_default(condition, False)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_match(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
