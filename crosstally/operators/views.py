"""Views of a feed's rows for use in analyses."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.feeds import Feed
from crosstally.functions.columns import column, quote_identifier
from crosstally.functions.months import with_month
from crosstally.functions.text import as_text
from crosstally.operators.consolidation import latest_per_key

MASTER = "master"
HISTORY = "history"


@dataclass(frozen=True)
class FeedView:
    """A feed's consolidated rows, with ``year`` and ``month``.

    The `MASTER` layer has one row per key. The `HISTORY` layer has one row per key and month.
    """

    feed: Feed
    rows: DataFrame
    layer: str = MASTER

    @classmethod
    def master_of(cls, feed: Feed, history_df: DataFrame) -> FeedView:
        """Build a master view of the latest history row per key, computed on read rather than stored."""
        return cls(feed, with_month(latest_per_key(history_df, feed), feed.date))

    @property
    def key_parts(self) -> list[Column]:
        """The key columns as exact strings, used as the join key between feeds."""
        return [
            as_text(column(name), self.rows.schema[name].dataType)
            for name in self.feed.keys
        ]

    @property
    def key_text(self) -> Column:
        """The key for display: the parts of a composite key are joined by ``|``."""
        parts = self.key_parts
        return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)

    def bind(self) -> FeedView:
        """Register the rows as a temporary view named after the feed, and return a `FeedView` that reads from it."""
        view_name = quote_identifier(self.feed.name)
        self.rows.createOrReplaceTempView(view_name)
        return replace(self, rows=self.rows.sparkSession.table(view_name))
