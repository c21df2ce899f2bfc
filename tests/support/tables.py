"""Helpers for order-independent table comparison and for inspecting output files."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(spark, schema, rows):
    """Create a small DataFrame through Arrow so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def to_tuples(table):
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows):
    """Convert a DataFrame, Arrow table or iterable of tuples to a multiset of rows."""

    def normalize_value(value):
        return (
            round(value, 9)
            if isinstance(value, float)
            else tuple(value) if isinstance(value, list) else value
        )

    rows = to_tuples(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows
    return Counter(tuple(map(normalize_value, row)) for row in rows)


def list_relative_paths(folder, pattern="*.parquet"):
    """Return the sorted relative paths under ``folder`` that match ``pattern``, searching recursively."""
    return sorted(str(path.relative_to(folder)) for path in Path(folder).rglob(pattern))


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def parametrize_queries(queries, *snapshots):
    """Parametrize a test over each query and snapshot. The ``answer`` fixture provides the query result."""
    queries = queries if isinstance(queries, list) else [queries]
    params = [
        pytest.param(query, name, id=f"{query.__name__}-{name}")
        for name in snapshots
        for query in queries
    ]
    return pytest.mark.parametrize(("query", "snapshot"), params)


def shuffled_bytes(spark, job):
    """Run ``job`` and return the shuffle bytes written by the session while it ran."""

    def get_total_shuffle_write():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    job()
    return get_total_shuffle_write() - bytes_before
