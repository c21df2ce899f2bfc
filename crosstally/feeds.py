"""Feed configuration: the file name pattern, key columns and date column of each source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Feed:
    """One source of periodic extracts.

    Attributes:
        name: The name of the feed's folder in the store and of its SQL view.
        keys: The columns that together identify a record.
        date_column: The date column that determines a row's month partition.
        date_form: The date format, ``"YYYYMM"`` or ``"DD-MM-YYYY"``. Any other value is treated as undeclared.
        parsed_date_column: The output column for the parsed date. Defaults to ``date_column``.
        pattern: The substring that identifies the feed's file names. Defaults to ``name``.
        sheet: The worksheet to read, by zero-based index or by name.
        column_types: Spark types for workbook columns whose type should not be inferred.
    """

    name: str
    keys: tuple[str, ...]
    date_column: str
    date_form: str | None = None
    parsed_date_column: str | None = None
    pattern: str | None = None
    sheet: int | str = 0
    column_types: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        keys = (self.keys,) if isinstance(self.keys, str) else tuple(self.keys)
        if not keys:
            raise ValueError(f"Feed {self.name!r} needs at least one key column")
        if self.name in ("", ".", "..") or "/" in self.name:
            raise ValueError(
                f"{self.name!r} cannot name a feed, because it cannot name a folder"
            )
        object.__setattr__(self, "keys", keys)

    @property
    def date(self) -> str:
        """The name of the business date column in the history and master tables."""
        return self.parsed_date_column or self.date_column

    @property
    def name_pattern(self) -> str:
        return self.name if self.pattern is None else self.pattern

    @property
    def required_columns(self) -> tuple[str, ...]:
        return (*self.keys, self.date_column)

    def with_text_column(self, column_name: str) -> Feed:
        """Return a copy of the feed in which the column always exists as a string, regardless of workbook contents."""
        return replace(self, column_types={**self.column_types, column_name: "string"})
