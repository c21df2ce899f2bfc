"""Tests that physical plans scale to large inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crosstally import workspace
from crosstally.operators import reconciliation, reissues, statuses
from crosstally.operators.consolidation import apply_changes, union_changes
from crosstally.operators.layout import repartition_by_output_file
from crosstally.plans.ingest_rows import rebuild_master
from crosstally.queries import corrections, estimates, ledgers, loading, quality
from crosstally.queries.snapshot import INVOICES, SETTLEMENTS, Snapshot
from crosstally.session import temporary_settings
from crosstally.sources import paths
from tests.support.tables import executed_plan

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def data(spark, snapshot_folders):
    return Snapshot(spark, snapshot_folders["small"])


def test_find_gap_rows_uses_one_column_pruned_scan_and_one_shuffle_per_ledger(
    spark, data
):
    with temporary_settings(spark, NO_BROADCASTS):
        plan = executed_plan(reconciliation.find_gap_rows(*data.masters()))
    assert re.findall(r"ReadSchema: struct<(.*?)>", plan) == [
        "tracking_no:string,settled_on:timestamp_ntz",
        "waybill_no:string,invoiced_on:timestamp_ntz",
    ]
    assert (
        plan.count("Exchange hashpartitioning")
        == len(re.findall(r"WindowGroupLimit.*Partial", plan))
        == 2
    )


def test_upsert_splits_skewed_month_and_coalesces_small_month_in_one_shuffle(spark):
    df = spark.range(9_000).selectExpr(
        "id", "2026 AS year", "if(id < 8990, 3, 4) AS month"
    )
    changes_df = union_changes(
        df, df.filter("id % 2 = 0"), removed=df.filter("id > 8995")
    )
    month_volumes = {(2026, 3): 29.5, (2026, 4): 0.001}
    upserted_df = apply_changes(
        repartition_by_output_file(changes_df, month_volumes, F.hash("id")),
        ["id", "_file"],
    )
    assert executed_plan(upserted_df).count("Exchange") == 1
    partition_counts = (
        upserted_df.groupBy("month", F.spark_partition_id()).count().collect()
    )
    assert [row["count"] for row in partition_counts if row.month == 4] == [8]
    assert (
        len(partition_counts) >= 31
        and max(row["count"] for row in partition_counts) < 400
    )
    with pytest.raises(Exception, match="month that was not counted"):
        repartition_by_output_file(df, {(2026, 3): 1.0}, F.hash("id")).collect()


def test_filters_do_not_duplicate_date_parsing(data):
    assert (
        executed_plan(data.valid(INVOICES).filter("year = 2026 AND month = 3")).count(
            "regexp_replace("
        )
        == 1
    )


def test_status_distribution_prunes_master_partitions(data):
    store = data.restore_store(SETTLEMENTS)
    rebuild_master(store, SETTLEMENTS)
    plan = executed_plan(
        statuses.count_by_status(
            store.view(SETTLEMENTS).rows, "expense_status", month=3
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*\(month#\d+ = 3\)", plan)
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        corrections.file_supersession,
        corrections.shadowed_corrections,
        estimates.approx_ledger_overlap,
        estimates.screen_incoming_invoices,
        ledgers.gap_aging,
        ledgers.gap_backlog_by_month,
        ledgers.gap_changes_after_load,
        ledgers.match_rate_by_month,
        loading.dedupe_invoice_batch,
        quality.profile_raw_columns,
        quality.required_columns,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(spark, data, query):
    with temporary_settings(spark, NO_BROADCASTS):
        plan = query(spark, data.folder)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Cartesian|Broadcast|Python|Arrow", plan)


def test_aqe_splits_skewed_join_on_reissue_origin(spark, data):
    hot_key = F.lit(data.table("settlement_history").first().tracking_no)
    links_df = (
        spark.range(20_000, numPartitions=8)
        .selectExpr("md5(string(id)) AS number")
        .withColumn("target", hot_key)
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, NO_BROADCASTS | low_skew_thresholds):
        assert "skew=true" in executed_plan(
            reissues.trace_origins(links_df, data.history(SETTLEMENTS))
        )


def test_staged_data_is_written_to_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with workspace.staged(spark.range(1)) as staged_df:
        [staged_file, *_] = staged_df.inputFiles()
        assert checkpoint_dir in staged_file and paths.exists(spark, staged_file)
    assert not paths.exists(spark, staged_file) and paths.exists(spark, checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(cluster_session)
