"""Upsert a stream of rows into a feed's history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crosstally.feeds import Feed
from crosstally.operators.validation import require_columns
from crosstally.plans.ingest_rows import ingest_rows, upsert_history
from crosstally.sources.store import CHECKPOINT_FOLDER, Store
from crosstally.streaming import runner


def stream_into_history(
    store: Store,
    feed: Feed,
    stream_df: DataFrame,
    load_order: Sequence[str],
    *,
    refresh_master: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert raw rows as they arrive, rewriting only the month partitions that each micro-batch changes.

    There is no watermark, since corrections may arrive arbitrarily late. The history table is the only state: it
    stores each row's ``load_order``, so a late or replayed batch cannot overwrite a newer row.
    """
    require_columns(stream_df, feed)
    load_batch = ingest_rows if refresh_master else upsert_history
    return runner.start(
        stream_df,
        lambda batch_df: load_batch(
            store, feed, batch_df, load_order, in_sequence=False
        ),
        store.folder(CHECKPOINT_FOLDER, "rows", feed.name),
        interval,
    )
