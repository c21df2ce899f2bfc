"""Streaming results match batch results despite out-of-order rows and a mid-batch failure."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from crosstally.queries import loading, streams
from crosstally.queries.snapshot import (
    LEDGERS,
    LOAD_ORDER,
    PENDING_TABLES,
    SCHEMAS,
    SETTLEMENTS,
    Snapshot,
)
from crosstally.streaming import runner
from crosstally.streaming.history import stream_into_history
from crosstally.streaming.open_gaps import OpenGaps
from crosstally.streaming.overdue import OverdueInvoices
from crosstally.streaming.rejection_rates import RejectionRates
from crosstally.streaming.status_counts import StatusCounts
from tests.support.tables import to_multiset, list_relative_paths, make_df

NUM_DELIVERIES = 3


@pytest.fixture
def snapshot():
    return "awkward"


@pytest.fixture
def stored(spark, snapshot_folders, snapshot):
    return Snapshot(spark, snapshot_folders[snapshot])


@pytest.fixture
def arriving(spark, tmp_path):
    """A snapshot whose pending tables grow with each delivery."""
    return Snapshot(spark, str(tmp_path / "arriving"))


@pytest.fixture
def deliver_all(stored, tmp_path, monkeypatch):
    """Run a job after each delivery. The second micro-batch is processed, fails before commit, and is replayed."""
    original_start = runner.start

    def start_with_failure(stream_df, process_batch, *args):
        def process_then_fail(batch):
            process_batch(batch)
            raise OSError("stopped")

        return original_start(stream_df, process_then_fail, *args)

    def run(start_query, after_failure=lambda: None, after_replay=lambda: None):
        for delivery in range(NUM_DELIVERIES):
            for feed in LEDGERS:
                source_table = pq.read_table(
                    f"{stored.folder}/{PENDING_TABLES[feed]}.parquet"
                )
                input_dir = tmp_path / "arriving" / f"{PENDING_TABLES[feed]}.parquet"
                input_dir.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    source_table[delivery::NUM_DELIVERIES],
                    input_dir / f"{delivery}.parquet",
                )
            if delivery == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(runner, "start", start_with_failure)
                    start_query().awaitTermination()
                after_failure()
            start_query().awaitTermination()
            if delivery == 1:
                after_replay()

    return run


def assert_matches(actual_df, expected):
    assert to_multiset(actual_df.select(expected.columns)) == to_multiset(
        expected.fetchall()
    )


def test_history_and_master_match_batch_results(
    store, stored, arriving, deliver_all, sql
):
    def record_file_listing():
        listings.append(list_relative_paths(store.root))

    listings = []
    store.import_history(SETTLEMENTS, stored.table("settlement_history"))
    deliver_all(
        lambda: stream_into_history(
            store, SETTLEMENTS, arriving.pending_stream(SETTLEMENTS), LOAD_ORDER
        ),
        after_failure=record_file_listing,
        after_replay=record_file_listing,
    )
    assert listings[0] == listings[1]
    assert_matches(
        store.history(SETTLEMENTS).read(), sql(streams.STREAM_SETTLEMENT_HISTORY_SQL)
    )
    assert_matches(
        store.master(SETTLEMENTS).read(), sql(loading.INGEST_SETTLEMENTS_SQL)
    )


def test_open_gaps_match_batch_results(store, stored, arriving, deliver_all, sql):
    gaps = OpenGaps(store.spark, store.folder("gaps"))
    deliver_all(
        lambda: gaps.start(*stored.histories(), *map(arriving.pending_stream, LEDGERS))
    )
    assert_matches(gaps.read(), sql(streams.STREAM_OPEN_GAPS_SQL))


def test_status_counts_match_batch_results(store, arriving, deliver_all, sql):
    counts = StatusCounts(
        store.spark, store.folder("counts"), SETTLEMENTS, "expense_status", LOAD_ORDER
    )
    deliver_all(lambda: counts.start(arriving.pending_stream(SETTLEMENTS)))
    assert_matches(counts.read(), sql(streams.STREAM_STATUS_COUNTS_SQL))


def test_rejection_rates_match_batch_results(store, arriving, deliver_all, sql):
    rates = RejectionRates(store.spark, store.folder("rates"))
    deliver_all(
        lambda: rates.start(
            {feed: arriving.pending_stream(feed) for feed in LEDGERS}, "arrived_at"
        )
    )
    assert_matches(rates.read(), sql(streams.STREAM_REJECTION_RATES_SQL))


def test_overdue_invoices_match_batch_results(store, arriving, deliver_all, sql):
    alerts = OverdueInvoices(store.spark, store.folder("alerts"))
    deliver_all(
        lambda: alerts.start(
            *((feed, arriving.pending_stream(feed)) for feed in LEDGERS), "arrived_at"
        )
    )
    assert_matches(alerts.read(), sql(streams.STREAM_OVERDUE_INVOICES_SQL))


@pytest.mark.parametrize("table", ["counts", "gaps", "alerts"])
def test_small_batch_rewrites_only_affected_month_partition(
    spark, store, arriving, table
):
    def process_delivery(file_id, keys_and_months):
        rows = [
            (
                file_id,
                row_no,
                datetime(2025, month, 1),
                str(key),
                f"2025{month:02d}",
                f"status {file_id}",
                *[None] * 6,
            )
            for row_no, (key, month) in enumerate(keys_and_months)
        ]
        delivery_df = make_df(spark, SCHEMAS["settlement_rows"], rows)
        delivery_df.write.mode("append").parquet(
            f"{arriving.folder}/settlement_rows.parquet"
        )
        pending_streams = [arriving.pending_stream(feed) for feed in LEDGERS]
        if table == "counts":
            counts = StatusCounts(
                spark, store.root, SETTLEMENTS, "expense_status", LOAD_ORDER
            )
            counts.start(pending_streams[0]).awaitTermination()
        elif table == "gaps":
            OpenGaps(spark, store.root).start(
                *map(store.view_or_empty, LEDGERS), *pending_streams
            ).awaitTermination()
        else:
            OverdueInvoices(spark, store.root).start(
                *zip(LEDGERS, pending_streams), "arrived_at"
            ).awaitTermination()
        return set(list_relative_paths(store.folder(table)))

    Path(arriving.folder, "invoice_rows.parquet").mkdir(parents=True)
    files_before = process_delivery(1, [(key, key % 12 + 1) for key in range(2_400)])
    files_after = process_delivery(2, [(key, 3) for key in range(2_342, 2_462, 12)])
    assert len(files_before) > 10
    assert {path.split("/")[1] for path in files_before ^ files_after} == {"month=03"}
    if table != "counts":
        assert (
            "RocksDBStateStoreProvider"
            in Path(store.folder("checkpoint", "offsets", "0")).read_text()
        )
