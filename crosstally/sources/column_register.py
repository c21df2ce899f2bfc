"""Registry of the columns and cell types observed in a feed's workbooks.

Undeclared columns are stored as cell text, which can represent any future value. Types are applied on read, so they
can be widened without rewriting a month partition and do not depend on how the files were batched into runs.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import SparkSession

from crosstally.operators.sheet_tables import SheetColumn
from crosstally.sources import paths


@dataclass(frozen=True)
class ColumnRegistry:
    """A directory with one JSON file per version, so that an interrupted write cannot corrupt earlier state."""

    spark: SparkSession
    path: str

    def read(self) -> dict[str, SheetColumn]:
        """Return the columns keyed by header, in first-seen order."""
        for version_path in sorted(self._versions(), reverse=True):
            with suppress(json.JSONDecodeError):
                entries = json.loads(paths.read_text(self.spark, version_path))
                return {
                    header: SheetColumn(name, tuple(cell_types))
                    for header, (name, cell_types) in entries.items()
                }
        return {}

    def save(self, sheet_columns: Mapping[str, SheetColumn]) -> None:
        if sheet_columns != self.read():
            version_path = paths.join(self.path, f"{len(self._versions()):08d}.json")
            paths.write_text(self.spark, version_path, json.dumps(sheet_columns))

    def _versions(self) -> list[str]:
        return paths.glob(self.spark, self.path, "*.json")
