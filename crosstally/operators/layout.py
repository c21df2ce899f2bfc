"""Assign rows to output files by month partition: one file for a small month, as many as needed for a large one.

A month's *volume* is its size measured in full-size files. An approximation is enough, so it is estimated
from row counts or directory sizes that are already known, without a sampling pass.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.functions.columns import array_literal
from crosstally.functions.months import Month

FILE_ROWS = 4_000_000
FILE_BYTES = 128 * 1024 * 1024

# Minimum target file size, as a fraction of a full file. Smaller files put otherwise idle cores to use.
_SMALLEST_FILE = 1 / 200

# Below this volume per core, launching one task per file would take longer than writing the files.
_SMALLEST_TASK = 1 / 50

# A month with this fraction of a batch produces a reasonably sized file in every task that scans the batch.
_BULK_SHARE = 1 / 8

Volumes = Mapping[Month, float]


def estimate_month_volumes(row_counts: Mapping[Month, int]) -> Volumes:
    return {month: row_count / FILE_ROWS for month, row_count in row_counts.items()}


def find_bulk_months(volumes: Volumes, num_cores: int) -> list[Month]:
    """Return the months that make up enough of a large batch to be written without repartitioning."""
    min_volume = max(_BULK_SHARE * sum(volumes.values()), _SMALLEST_FILE * num_cores)
    return [month for month, volume in volumes.items() if volume >= min_volume]


def in_months(months: Iterable[Month]) -> Column:
    return F.expr("year * 100 + month").isin(
        [year * 100 + month for year, month in months]
    )


def repartition_by_output_file(
    rows: DataFrame, volumes: Volumes, distribution_hash: Column
) -> DataFrame:
    """Add an output file ID, ``_file``, and repartition by it. ``volumes`` must cover every month in ``rows``.

    Rows with the same month and ``distribution_hash`` share a file, so they can be merged without another shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    # Assign file IDs from the largest month to the smallest, to balance the load when tasks write several files.
    volumes = dict(sorted(volumes.items(), key=lambda entry: entry[1], reverse=True))
    volume_per_core = sum(volumes.values()) / num_cores
    file_volume = min(1.0, max(_SMALLEST_FILE, volume_per_core))
    file_counts = [
        max(1, math.ceil(volume / file_volume)) for volume in volumes.values()
    ]
    num_partitions = (
        sum(file_counts)
        if volume_per_core > _SMALLEST_TASK
        else min(sum(file_counts), num_cores)
    )
    months = array_literal([year * 100 + month for year, month in volumes], "int")

    def lookup_by_month(values: list[int]) -> Column:
        return F.element_at(
            F.map_from_arrays(months, array_literal(values, "int")),
            F.expr("year * 100 + month"),
        )

    file_id = (
        lookup_by_month(list(itertools.accumulate(file_counts)))
        - 1
        - F.pmod(distribution_hash, lookup_by_month(file_counts))
    )
    unknown_month_error = F.raise_error(
        "A row falls in a month that was not counted; is the input different on each read?"
    )
    with_file_id_df = rows.withColumn(
        "_file", F.coalesce(file_id.cast("int"), unknown_month_error)
    )
    return with_file_id_df.repartitionById(max(num_partitions, 1), "_file")
