"""Query mediator: executes requests that specify a view, filters, columns, sort order and limit.

A request is plain data. Column names are validated against the view and values are passed as
literals, so no part of a request is ever parsed as SQL.
"""

import operator
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    contains,
    desc_nulls_last,
    lit,
    lower,
    row_number,
    startswith,
)
from pyspark.sql.types import StringType

from jobweave.operators.ranking import with_rank
from jobweave.plans.views import get_view

# Up to this limit, Spark takes the top K rows of each partition and merges them in one task.
_MAX_TOP_K_LIMIT = 10_000

_FILTER_OPERATORS: dict[str, Callable[..., Column]] = {
    "equals": operator.eq,
    "differs": operator.ne,
    "at_least": operator.ge,
    "at_most": operator.le,
    "contains": contains,
    "starts_with": startswith,
    "one_of": lambda column, *values: column.isin(*values),
    "is_null": lambda column, _: column.isNull(),
    "is_not_null": lambda column, _: column.isNotNull(),
}


@dataclass(frozen=True)
class Filter:
    """A predicate on one column. Strings compare case-insensitively; nulls match only `is_null`."""

    column: str
    test: str
    value: Any = None

    def __post_init__(self):
        if self.test not in _FILTER_OPERATORS:
            raise ValueError(
                f"unknown test {self.test!r}; the tests are {', '.join(_FILTER_OPERATORS)}"
            )
        if (self.test == "one_of") != isinstance(self.value, (list, tuple)):
            raise ValueError("'one_of' takes a list of values, and no other test does")
        if not all(
            isinstance(value, str | int | float | date | None) for value in self.values
        ):
            raise ValueError("filter values must be texts, numbers or dates")

    @property
    def values(self) -> Sequence[Any]:
        return self.value if self.test == "one_of" else [self.value]

    def condition(self, df: DataFrame) -> Column:
        operands = [df[self.column], *map(lit, self.values)]
        if isinstance(df.schema[self.column].dataType, StringType):
            operands = [lower(operand.cast("string")) for operand in operands]
        return _FILTER_OPERATORS[self.test](*operands)


@dataclass(frozen=True)
class Order:
    """A sort key. Strings sort by code point, and nulls come last in both directions."""

    column: str
    descending: bool = False

    def key(self) -> Column:
        return (desc_nulls_last if self.descending else asc_nulls_last)(self.column)


@dataclass(frozen=True)
class Request:
    """A query against one view. Filters are combined with AND; empty `columns` selects all."""

    view: str
    filters: Sequence[Filter] = ()
    columns: Sequence[str] = ()
    order: Sequence[Order] = ()
    limit: int | None = None

    def __post_init__(self):
        get_view(self.view)
        if self.limit is not None and not (
            isinstance(self.limit, int) and self.limit >= 0
        ):
            raise ValueError("the limit must be a whole number from 0")

    @classmethod
    def from_mapping(cls, fields: Mapping[str, Any]) -> "Request":
        """Build a request from a parsed JSON object with the same field names."""
        filters = [Filter(**spec) for spec in fields.get("filters", ())]
        order = [Order(**spec) for spec in fields.get("order", ())]
        return cls(**{**fields, "filters": filters, "order": order})


def execute_request(
    request: Request, read_table: Callable[[str], DataFrame], run_date: date
) -> DataFrame:
    """Execute a request against the integrated tables, which `read_table` loads by name."""
    return execute_request_on_view(
        request, get_view(request.view).build(read_table, run_date)
    )


def execute_request_on_view(request: Request, view_df: DataFrame) -> DataFrame:
    """Execute a request against a DataFrame of its view, such as a published copy.

    If the request has both a sort order and a limit, the first result column is a 1-based `rank`.
    Without a sort order, the view's default ordering applies, if it has one.
    """
    referenced_columns = {
        *request.columns,
        *(clause.column for clause in (*request.filters, *request.order)),
    }
    if unknown_columns := sorted(referenced_columns.difference(view_df.columns)):
        raise ValueError(
            f"{request.view} has no column {', '.join(map(repr, unknown_columns))}"
        )

    df = view_df
    columns = list(request.columns or view_df.columns)
    for predicate in request.filters:
        df = df.filter(predicate.condition(df))
    requested_keys = [order.key() for order in request.order]
    sort_keys = requested_keys or get_view(request.view).order()
    if request.limit is None:
        return (df.orderBy(*sort_keys) if sort_keys else df).select(*columns)
    return _top_ranked_rows(df, sort_keys, request.limit).select(
        *(["rank"] if requested_keys else []), *columns
    )


def _top_ranked_rows(
    df: DataFrame, sort_keys: Sequence[Column | str], limit: int
) -> DataFrame:
    if limit > _MAX_TOP_K_LIMIT:
        ranked = with_rank(df, [], [*sort_keys, *df.columns])
        return ranked.filter(col("rank") <= min(limit, sys.maxsize)).orderBy("rank")
    if not sort_keys:
        return df.limit(limit)
    rank = row_number().over(Window.orderBy(*sort_keys)).cast("long")
    return df.orderBy(*sort_keys).limit(limit).withColumn("rank", rank)
