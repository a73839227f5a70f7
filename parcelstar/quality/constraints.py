"""Spark jobs that validate the constraints defined in ``parcelstar.schemas``.

The audits report per-column violations in stored tables. ``count_violations`` validates a load
before it is published.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.functions.measures import sum_or_zero
from parcelstar.operators.dedup import find_duplicate_keys
from parcelstar.operators.joins import lookup_join, anti_join
from parcelstar.operators.shaping import unpivot_groups, union_all
from parcelstar.schemas import UNKNOWN_KEY, Table
from parcelstar.session import run_concurrently
from parcelstar.sources.tables import TableProvider

# Violating row counts by table name and constraint type.
Violations = dict[str, dict[str, int]]


def audit_not_null(tables: TableProvider, schemas: Iterable[Table]) -> DataFrame:
    """Count the total rows and the null values for each required column."""

    def build_aggregates(table: Table) -> dict[str, dict[str, str]]:
        return {
            name: {
                "checked_rows": "count(*)",
                "violating_rows": f"count(*) - count({name})",
            }
            for name in table.required
        }

    return _aggregate_per_column(tables, schemas, build_aggregates)


def audit_ranges(tables: TableProvider, schemas: Iterable[Table]) -> DataFrame:
    """Return the violation count, min and max per range-constrained column, ignoring nulls."""

    def build_aggregates(table: Table) -> dict[str, dict[str, str]]:
        return {
            name: {
                "violating_rows": f"count_if({name} NOT BETWEEN {low} AND {high})",
                "lowest": f"int(min({name}))",
                "highest": f"int(max({name}))",
            }
            for name, (low, high) in table.ranges.items()
        }

    return _aggregate_per_column(tables, schemas, build_aggregates)


def audit_widths(tables: TableProvider, schemas: Iterable[Table]) -> DataFrame:
    """Return the violation count and maximum value length per width-constrained column."""

    def build_aggregates(table: Table) -> dict[str, dict[str, str]]:
        return {
            name: {
                "declared_width": str(width),
                "violating_rows": f"count_if(length({name}) > {width})",
                "longest": f"max(length({name}))",
            }
            for name, width in table.widths.items()
        }

    return _aggregate_per_column(tables, schemas, build_aggregates)


def audit_unique(tables: TableProvider, schemas: Iterable[Table]) -> DataFrame:
    """Count duplicate values and affected rows per unique key, ignoring keys containing nulls."""
    return union_all(
        _find_non_null_duplicate_keys(tables[table.name], key).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(",".join(key)).alias("key_columns"),
            F.count("*").alias("repeated_keys"),
            sum_or_zero("row_count").alias("violating_rows"),
        )
        for table in schemas
        for key in table.unique
    )


def audit_foreign_keys(
    tables: TableProvider, child: Table, parents: Iterable[Table]
) -> DataFrame:
    """Return the child table's orphaned foreign key values, including -1 and ignoring nulls.

    All keys are aggregated in one scan before the join, so a frequent value is looked up only once.
    """
    fk_columns = {
        name: {"parent": F.lit(parent), "missing_key": F.col(name).cast("bigint")}
        for name, parent in child.foreign_keys.items()
    }
    child_keys = (
        tables[child.name]
        .select(unpivot_groups("column_name", fk_columns))
        .where("missing_key IS NOT NULL")
        .groupBy("column_name", "parent", "missing_key")
        .agg(F.count("*").alias("violating_rows"))
    )
    parent_keys = union_all(
        tables[parent.name].selectExpr(
            f"'{parent.name}' AS parent", f"bigint({parent.primary_key}) AS missing_key"
        )
        for parent in parents
    )
    orphaned_keys = anti_join(child_keys, parent_keys, ["parent", "missing_key"])
    return orphaned_keys.select("column_name", "missing_key", "violating_rows")


def build_violation_conditions(
    table: Table, allow_unknown: bool = False
) -> dict[str, Column]:
    """Build a violation predicate for each row-level constraint type of a newly built table.

    Its foreign keys have just been looked up, so only the unknown key (-1) can be orphaned.
    """
    conditions = {
        "not_null": [f"{name} IS NULL" for name in table.required],
        "foreign_key": [
            f"{c} = {UNKNOWN_KEY}" for c in table.foreign_keys if not allow_unknown
        ],
        "width": [f"length({name}) > {width}" for name, width in table.widths.items()],
    }
    if table.ranges:
        conditions["range"] = [
            f"{c} NOT BETWEEN {low} AND {high}"
            for c, (low, high) in table.ranges.items()
        ]
    return {
        kind: F.expr(" OR ".join(exprs) or "false")
        for kind, exprs in conditions.items()
    }


def count_violations(
    spark: SparkSession,
    tables: TableProvider,
    schemas: Sequence[Table],
    allow_unknown: bool = False,
) -> Violations:
    """Count the violating rows in each newly built table by constraint type."""

    def count_for_table(table: Table) -> dict[str, int]:
        df = tables[table.name]
        conditions = build_violation_conditions(table, allow_unknown)
        counts = df.agg(
            *(
                F.count_if(condition).alias(kind)
                for kind, condition in conditions.items()
            )
        )
        return counts.first().asDict() | {
            "unique": _count_duplicate_key_rows(df, table.unique)
        }

    return dict(
        zip(
            (table.name for table in schemas),
            run_concurrently(spark, count_for_table, schemas),
        )
    )


def has_no_violations(violations: Violations) -> bool:
    """Return whether all violation counts are zero."""
    return not any(count for counts in violations.values() for count in counts.values())


def _find_non_null_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return find_duplicate_keys(
        df.where(" AND ".join(f"{name} IS NOT NULL" for name in key)), key
    )


def _count_duplicate_key_rows(df: DataFrame, keys: Sequence[Sequence[str]]) -> int:
    """Count each row with a duplicate key once, joining only when multiple keys are violated."""
    counts_by_key = {
        key: _find_non_null_duplicate_keys(df, key)
        .agg(sum_or_zero("row_count"))
        .first()[0]
        for key in keys
    }
    violated_keys = [key for key, count in counts_by_key.items() if count]
    if len(violated_keys) < 2:
        return sum(counts_by_key.values())
    valid_df = df
    for key in violated_keys:
        valid_df = lookup_join(
            valid_df, _find_non_null_duplicate_keys(df, key), key, "left_anti"
        )
    return df.count() - valid_df.count()


def _aggregate_per_column(
    tables: TableProvider,
    schemas: Iterable[Table],
    build_aggregates: Callable[[Table], Mapping[str, Mapping[str, str]]],
) -> DataFrame:
    """Compute SQL aggregates in one scan per table and return one row per table and column."""

    def aggregate_table(table: Table) -> DataFrame:
        columns = {
            column: {name: F.expr(aggregate) for name, aggregate in aggregates.items()}
            for column, aggregates in build_aggregates(table).items()
        }
        table_name_col = F.lit(table.name).alias("table_name")
        return tables[table.name].agg(
            table_name_col, unpivot_groups("column_name", columns)
        )

    return union_all(
        aggregate_table(table) for table in schemas if build_aggregates(table)
    )
