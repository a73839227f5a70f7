"""Run vectorised Python kernels over a DataFrame's text column with bounded memory."""

import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

_BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[..., Mapping[str, Sequence]]


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def with_text_columns(
    docs: DataFrame, kernel: Kernel, ddl: str, *extra_cols: Column
) -> DataFrame:
    """Add the columns declared in ``ddl``, computed per chunk by ``kernel(texts, *extra_cols)``.

    Existing columns with the same names are replaced. Only the kernel's arguments are serialised to
    Python. Each call receives about ``CHUNK_BYTES`` of text and documents are never split, so peak
    memory scales with the longest document.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        results = (
            kernel(*(column[chunk] for column in columns))
            for chunk in iter_chunks(columns[0])
        )
        return pa.concat_arrays(
            [
                pa.record_batch(result, schema=arrow_schema).to_struct_array()
                for result in results
            ]
        )

    configure_workers(docs.sparkSession)
    # Spark would re-evaluate a deterministic UDF for every filter on its result.
    kernel_udf = F.arrow_udf(apply_kernel, schema).asNondeterministic()
    result_col = temp_column_name()
    return (
        docs.withColumn(result_col, kernel_udf(text_or_empty(), *extra_cols))
        .withColumns({name: F.col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into slices of about ``chunk_bytes``, counting 256 bytes of overhead per row."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + 256, dtype=np.int64
    )
    splits = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *splits.tolist(), len(texts)])
    )


def build_schema(**columns: pa.DataType) -> StructType:
    """Build a Spark schema. Unlike DDL parsing, this needs no session and works on executors."""
    return from_arrow_schema(pa.schema(columns))


def to_record_batch(rows: Sequence[tuple], schema: StructType) -> pa.RecordBatch:
    """Convert tuples to an Arrow record batch with the given Spark schema."""
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(to_arrow_schema(schema)))
    )


def temp_column_name() -> str:
    """Return a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def configure_workers(spark: SparkSession) -> None:
    """Add the repo root to the workers' PYTHONPATH and set a small Arrow batch limit if unset."""
    if spark.conf.get(_BATCH_LIMIT_CONF, None) is None:
        spark.conf.set(_BATCH_LIMIT_CONF, 4 * CHUNK_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
