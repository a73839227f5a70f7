"""Declarative data quality checks, executed by ``parcelstar.quality.runner``.

========================  ==============================================================
kind                      outcome
========================  ==============================================================
compare_count             FAIL unless ``rows`` and ``against`` have the same count
compare_aggregates        FAIL if same-named columns of two single-row tables differ by
                          more than ``tolerance``
expect_zero               FAIL unless the count of ``rows`` is 0
expect_zero_or_warning    WARNING unless the count of ``rows`` is 0
expect_empty_dataframe    FAIL if ``rows`` is not empty; reports the rows as findings
report_count              INFO with the count of ``rows``
report_dataframe          INFO; reports ``rows`` as findings
========================  ==============================================================

A count is either a row count or the scalar result of a SQL query such as ``SELECT count(*) ...``.
When a count is expected, a query with any numeric columns must return exactly one value, or the
check ends in ERROR. ``parcelstar.quality.history`` stores all rows of every finding.
"""

import json
import operator
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from parcelstar.operators.shaping import union_all
from parcelstar.sources.tables import TableProvider, query_tables

COMPARE_COUNT = "compare_count"
COMPARE_AGGREGATES = "compare_aggregates"
EXPECT_ZERO = "expect_zero"
EXPECT_ZERO_OR_WARNING = "expect_zero_or_warning"
EXPECT_EMPTY = "expect_empty_dataframe"
REPORT_COUNT = "report_count"
REPORT_ROWS = "report_dataframe"

PASS = "PASS"
FAIL = "FAIL"
WARNING = "WARNING"
ERROR = "ERROR"
INFO = "INFO"

# Maps each count-based check kind to (status if the count is zero, status otherwise).
COUNTING_KINDS = {
    EXPECT_ZERO: (PASS, FAIL),
    EXPECT_ZERO_OR_WARNING: (PASS, WARNING),
    EXPECT_EMPTY: (PASS, FAIL),
    REPORT_COUNT: (INFO, INFO),
    REPORT_ROWS: (INFO, INFO),
}

# Check kinds that report the matching rows as well as their count.
FINDING_KINDS = (EXPECT_EMPTY, REPORT_ROWS)

Source = str | Callable[[TableProvider], DataFrame]


@dataclass(frozen=True)
class _SqlSource:
    text: str

    def __call__(self, tables: TableProvider) -> DataFrame:
        return query_tables(self.text, tables)


@dataclass(frozen=True)
class Check:
    """A check on ``rows`` (a table name or a function of the tables), filtered by ``where``.

    ``where``, ``show`` and ``subject`` are SQL expressions. ``show`` selects the output columns for
    a failing row, and ``subject`` identifies the entity in that output, to track it across runs.
    Count-based checks that name the same table are evaluated in a single scan.
    """

    name: str
    kind: str
    description: str
    rows: Source
    where: str = "true"
    show: tuple[str, ...] = ("*",)
    against: Source | None = None
    tolerance: Decimal = Decimal(0)
    subject: str = "NULL"

    def selected(self, tables: TableProvider) -> DataFrame:
        """Return the source rows filtered by ``where`` and projected with ``show``."""
        return resolve(self.rows, tables).where(self.where).selectExpr(*self.show)


NumberedCheck = tuple[int, Check]


@dataclass(frozen=True)
class Suite:
    """A collection of checks, each paired with its position in the report."""

    checks: tuple[NumberedCheck, ...] = ()

    @classmethod
    def of(cls, checks: Iterable[Check]) -> "Suite":
        return cls().extended(checks)

    def __iter__(self) -> Iterator[NumberedCheck]:
        return iter(self.checks)

    def extended(self, checks: Iterable[Check]) -> "Suite":
        """Return a new suite with ``checks`` appended."""
        last_position = max((position for position, _ in self), default=0)
        return Suite((*self.checks, *enumerate(checks, start=last_position + 1)))

    def only(self, checks: Iterable[Check]) -> "Suite":
        """Return a suite filtered to ``checks``, preserving their original positions."""
        names = {check.name for check in checks}
        return Suite(tuple(entry for entry in self if entry[1].name in names))

    def scans(self) -> list[list[NumberedCheck]]:
        """Group the checks so that each group can be evaluated in a single scan."""
        groups: dict[str | int, list[NumberedCheck]] = {}
        for position, check in self:
            shares_scan = isinstance(check.rows, str) and check.kind in COUNTING_KINDS
            groups.setdefault(check.rows if shares_scan else position, []).append(
                (position, check)
            )
        return list(groups.values())

    def findings(self, tables: TableProvider) -> DataFrame:
        """Return all rows matched by the checks, labelled by check.

        The checks must be count-based and select the same ``show`` columns.
        """

        def build_finding(position: int, check: Check) -> Column:
            label_cols = [
                F.lit(position).alias("position"),
                F.lit(check.name).alias("check_name"),
            ]
            return F.when(
                F.expr(check.where), F.struct(*label_cols, *map(F.expr, check.show))
            )

        def scan_group(group: list[NumberedCheck]) -> DataFrame:
            matches_any = reduce(
                operator.or_, (F.expr(check.where) for _, check in group)
            )
            row_findings = F.array_compact(
                F.array(*(build_finding(*entry) for entry in group))
            )
            return (
                resolve(group[0][1].rows, tables)
                .where(matches_any)
                .select(F.inline(row_findings))
            )

        return union_all(scan_group(group) for group in self.scans())


def resolve(source: Source, tables: TableProvider) -> DataFrame:
    """Resolve a table name or callable source to a DataFrame."""
    return tables[source] if isinstance(source, str) else source(tables)


def is_count_query(source: Source, df: DataFrame) -> bool:
    """Return whether the source is a SQL query with a numeric result to be used as the count."""
    has_numeric_column = any(
        isinstance(field.dataType, NumericType) for field in df.schema
    )
    return isinstance(source, _SqlSource) and has_numeric_column


def count_source(
    source: Source, tables: TableProvider, where: str = "true"
) -> DataFrame:
    """Return the source's ``count`` as a DataFrame, with one row unless the query is invalid."""
    df = resolve(source, tables).where(where)
    if not is_count_query(source, df):
        return df.groupBy().count()
    if len(df.columns) > 1:
        raise ValueError(
            f"A count has one column; to expect no rows, use {EXPECT_EMPTY}"
        )
    return df.toDF("count")


def sql(query: str) -> Source:
    """Create a source that runs a Spark SQL query against the tables."""
    return _SqlSource(query)


def checks_from_json(json_text: str) -> list[Check]:
    """Parse a JSON list of checks. ``rows`` and ``against`` are table names or SQL queries."""

    def parse_source(value: str) -> Source:
        return value if value.isidentifier() else sql(value)

    converters = {
        "rows": parse_source,
        "against": parse_source,
        "show": tuple,
        "tolerance": Decimal,
    }
    return [
        Check(
            **{
                field: converters.get(field, str)(value)
                for field, value in entry.items()
            }
        )
        for entry in json.loads(json_text, parse_float=Decimal)
    ]
