"""Store inspection: row counts and consistency checks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from crosstally.feeds import Feed
from crosstally.operators.inventory import check_layers, count_rows_by_layer
from crosstally.operators.schemas import union_with_source_label
from crosstally.sources.store import Store


def count_store(store: Store, feeds: Sequence[Feed]) -> DataFrame:
    """Run `count_rows_by_layer` for each feed that has a history. Counts come from Parquet footers."""
    return _inspect_feeds(
        store, feeds, lambda history, master, feed: count_rows_by_layer(history, master)
    )


def audit_store(store: Store, feeds: Sequence[Feed]) -> DataFrame:
    """Run `check_layers` for each feed that has a history."""
    return _inspect_feeds(store, feeds, check_layers)


def _inspect_feeds(
    store: Store,
    feeds: Sequence[Feed],
    inspect_layers: Callable[[DataFrame, DataFrame, Feed], DataFrame],
) -> DataFrame:
    results = {}
    for feed in feeds:
        if store.history(feed).exists():
            history = store.history(feed).read()
            master = store.master(feed)
            results[feed.name] = inspect_layers(
                history, master.read() if master.exists() else history.limit(0), feed
            )
    if not results:
        raise FileNotFoundError(f"Nothing is stored in {store.root}")
    return union_with_source_label("feed", results)
