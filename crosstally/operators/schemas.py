"""Handle schema drift when combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StringType, StructField, StructType

from crosstally.functions.columns import column
from crosstally.functions.text import as_text


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source_label(
    label_col: str, dfs_by_source: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply `union_all`, adding a leading column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*")
        for name, df in dfs_by_source.items()
    )


def merge_schemas(stored_schema: StructType, incoming_schema: StructType) -> StructType:
    """Append new incoming fields to the stored schema. Names are case-insensitive, as in Spark."""
    stored_names = {name.lower() for name in stored_schema.names}
    return StructType(
        [
            *stored_schema,
            *(
                field
                for field in incoming_schema
                if field.name.lower() not in stored_names
            ),
        ]
    )


def conform_to_schema(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Cast incoming columns to their stored types so that all monthly partitions can be read together.

    A value that cannot be cast losslessly fails the job with an error naming the column. A new
    ``NullType`` column cannot be written to a file, so it is cast to string.
    """
    stored_types = {field.name.lower(): field.dataType for field in stored_schema}
    casts = {}
    for field in df.schema:
        writable_type = (
            StringType() if isinstance(field.dataType, NullType) else field.dataType
        )
        target_type = stored_types.get(field.name.lower(), writable_type)
        if target_type.simpleString() != field.dataType.simpleString():
            casts[field.name] = _cast_lossless(field, target_type)
    return df.withColumns(casts) if casts else df


def _cast_lossless(field: StructField, target_type: DataType) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, NullType):
        return value.cast(target_type)
    if isinstance(target_type, StringType):
        return as_text(value, field.dataType)
    cast_value = value.try_cast(target_type)
    error_prefix = F.lit(
        f"Column {field.name!r} is stored as {target_type.simpleString()} and cannot hold "
    )
    is_lossless = cast_value.try_cast(field.dataType).eqNullSafe(value)
    return F.when(is_lossless, cast_value).otherwise(
        F.raise_error(F.concat(error_prefix, value.cast("string")))
    )
