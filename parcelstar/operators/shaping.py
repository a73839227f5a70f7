"""Helpers for conforming DataFrames to table schemas, combining them and reshaping them."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.schemas import Table


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnsError`` listing any ``columns`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Select and cast the table's columns in schema order, followed by ``extra_columns``."""
    require_columns(df, [*table.columns, *extra_columns], table.name)
    cast_exprs = (f"CAST({f.name} AS {f.type}) AS {f.name}" for f in table.fields)
    return df.selectExpr(*cast_exprs, *extra_columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its mapping key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def unpivot_groups(
    label_column: str, groups: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator expression that emits one row per entry in ``groups``.

    Each row has the group name in ``label_column``, followed by the group's columns. Passing
    aggregate expressions computes multiple metrics as separate rows in a single scan.
    """
    structs = [
        F.struct(F.lit(name).alias(label_column), *alias_columns(cols))
        for name, cols in groups.items()
    ]
    return F.inline(F.array(*structs))


def preview(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return a 1-based ``position`` and ``columns`` for the first ``limit`` rows.

    Rows are ordered by ``order_by``, ascending with nulls last. Each task keeps only its local
    top N rows, which avoids a full sort or shuffle of the table.
    """
    top_df = df.orderBy(*(F.asc_nulls_last(name) for name in order_by)).limit(limit)
    sort_key = F.struct(*(F.struct(F.isnull(name), name) for name in order_by))
    collected_rows = F.collect_list(F.struct(sort_key, F.struct(*columns).alias("row")))
    return (
        top_df.agg(F.sort_array(collected_rows).alias("head"))
        .select(F.posexplode("head.row"))
        .selectExpr("pos + 1 AS position", "col.*")
    )
