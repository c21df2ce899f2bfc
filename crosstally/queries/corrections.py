"""Impact analysis for loading the pending settlements. These queries never write to a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.operators import corrections, statuses
from crosstally.operators.consolidation import keep_last
from crosstally.operators.extract_quality import (
    compute_file_fingerprints,
    find_duplicate_files,
)
from crosstally.queries.definitions import with_ctes
from crosstally.queries.quality import RESENT_FILES_SQL
from crosstally.queries.snapshot import (
    LOAD_ORDER,
    SETTLEMENT_PAYLOAD,
    SETTLEMENTS,
    Snapshot,
)
from crosstally.workspace import checkpoint

# Settlement dates have monthly granularity, so the date identifies the month.
_PERIOD = ["settled_on"]


def _history_and_batch(
    spark: SparkSession, snapshot_dir: str
) -> tuple[DataFrame, DataFrame]:
    snapshot = Snapshot(spark, snapshot_dir)
    return snapshot.history(SETTLEMENTS).rows, snapshot.valid(SETTLEMENTS)


def _stored_and_deduplicated_rows(
    spark: SparkSession, snapshot_dir: str
) -> tuple[DataFrame, DataFrame]:
    history_df, valid_df = _history_and_batch(spark, snapshot_dir)
    return corrections.filter_to_affected_months(history_df, valid_df), keep_last(
        valid_df, [*SETTLEMENTS.keys, *_PERIOD], LOAD_ORDER
    )


def upsert_preview(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Preview the upsert for each affected month without applying it.

    Counts the rows that would be ``inserted``, ``changed``, redelivered ``unchanged``, or left ``untouched``.
    """
    stored_df, deduplicated_df = _stored_and_deduplicated_rows(spark, snapshot_dir)
    return corrections.preview_upsert(
        stored_df, deduplicated_df, SETTLEMENTS, SETTLEMENT_PAYLOAD, _PERIOD
    )


UPSERT_PREVIEW_SQL = with_ctes(f"""
    SELECT settled_on, count(*) FILTER (fate = 'inserted') AS inserted, count(*) FILTER (fate = 'changed') AS changed,
           count(*) FILTER (fate = 'unchanged') AS unchanged, count(*) FILTER (fate = 'untouched') AS untouched,
           count(*) AS rows_after
    FROM (
        SELECT settled_on,
               CASE WHEN h.tracking_no IS NULL THEN 'inserted' WHEN w.tracking_no IS NULL THEN 'untouched'
                    WHEN {" OR ".join(f"h.{name} IS DISTINCT FROM w.{name}" for name in SETTLEMENT_PAYLOAD)}
                    THEN 'changed' ELSE 'unchanged' END AS fate
        FROM settlement_winners w FULL JOIN settlement_history h USING (tracking_no, settled_on))
    WHERE settled_on IN (SELECT settled_on FROM settlement_winners) GROUP BY ALL
""")


def erased_values(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find stored values that a load would overwrite with null, because upserts replace the entire row.

    Returns one row per key, month and ``column_name``, with the ``lost_value`` and the file responsible.
    """
    stored_df, deduplicated_df = _stored_and_deduplicated_rows(spark, snapshot_dir)
    erased_df = corrections.find_erased_values(
        stored_df, deduplicated_df, SETTLEMENTS, SETTLEMENT_PAYLOAD, _PERIOD
    )
    return erased_df.select(
        "tracking_no", "settled_on", "column_name", "lost_value", "file_id"
    )


ERASED_VALUES_SQL = with_ctes(" UNION ALL ".join(f"""
        SELECT tracking_no, settled_on, '{name}' AS column_name, h.{name}::VARCHAR AS lost_value, file_id
        FROM settlement_winners w JOIN settlement_history h USING (tracking_no, settled_on)
        WHERE w.{name} IS NULL AND h.{name} IS NOT NULL
        """ for name in SETTLEMENT_PAYLOAD))


def shadowed_corrections(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find corrections that will not affect any report.

    A key's last loaded row is shadowed if the key also exists in a later ``master_month``, which takes
    precedence in the master.
    """
    output_columns = ["expense_status", "amount_cents"]
    return corrections.find_shadowed_rows(
        *_history_and_batch(spark, snapshot_dir),
        SETTLEMENTS,
        LOAD_ORDER,
        output_columns,
    )


SHADOWED_CORRECTIONS_SQL = with_ctes("""
    SELECT tracking_no, v.file_id, v.row_no, v.settled_on, v.expense_status, v.amount_cents,
           m.settled_on AS master_month
    FROM valid_settlements v JOIN settlement_master_after m USING (tracking_no)
    QUALIFY row_number() OVER (PARTITION BY tracking_no ORDER BY v.file_id DESC, v.row_no DESC) = 1
        AND v.settled_on < m.settled_on
""")


def undone_corrections(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find corrections that would be reverted by a resent copy of an older extract.

    Returns one row per key and month, with the file, status and amount of the ``correction`` and ``resent`` rows.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    duplicate_files = find_duplicate_files(
        checkpoint(
            compute_file_fingerprints(snapshot.pending(SETTLEMENTS).drop("arrived_at"))
        )
    )
    reverted_df = corrections.find_reverted_corrections(
        snapshot.valid(SETTLEMENTS),
        duplicate_files,
        SETTLEMENTS,
        LOAD_ORDER,
        SETTLEMENT_PAYLOAD,
    )
    field_paths = {
        "file_id": "file_id",
        "status": "values.expense_status",
        "cents": "values.amount_cents",
    }
    struct_by_prefix = {"correction": "undone", "resent": "winner"}
    output_columns = (
        F.col(f"{struct_by_prefix[prefix]}.{field_paths[name]}").alias(
            f"{prefix}_{name}"
        )
        for prefix in struct_by_prefix
        for name in field_paths
    )
    return reverted_df.select("tracking_no", "year", "month", *output_columns)


UNDONE_CORRECTIONS_SQL = with_ctes(f"""
    SELECT tracking_no, year(settled_on)::INT AS year, month(settled_on)::INT AS month,
           c.file_id AS correction_file_id, c.expense_status AS correction_status, c.amount_cents AS correction_cents,
           w.file_id AS resent_file_id, w.expense_status AS resent_status, w.amount_cents AS resent_cents
    FROM settlement_winners w JOIN (
        SELECT * FROM valid_settlements
        WHERE file_id NOT IN (SELECT file_id FROM ({RESENT_FILES_SQL}) WHERE feed = 'settlements')
        QUALIFY row_number() OVER (PARTITION BY tracking_no, settled_on ORDER BY file_id DESC, row_no DESC) = 1
    ) c USING (tracking_no, settled_on)
    WHERE {" OR ".join(f"c.{name} IS DISTINCT FROM w.{name}" for name in SETTLEMENT_PAYLOAD)}
""")


def settlement_versions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build an SCD Type 2 history per key and month from the pending extracts. A load keeps only the final version.

    Returns one row per change of status or amount, with its validity interval and number of ``deliveries``.
    """
    tracked_columns = ["expense_status", "amount_cents"]
    valid_df = Snapshot(spark, snapshot_dir).valid(SETTLEMENTS)
    return corrections.build_scd2_history(
        valid_df, SETTLEMENTS, tracked_columns, LOAD_ORDER, "arrived_at"
    ).select(
        "tracking_no",
        "settled_on",
        "version_no",
        *tracked_columns,
        "file_id",
        "valid_from",
        "valid_to",
        "deliveries",
    )


SETTLEMENT_VERSIONS_SQL = with_ctes("""
    WITH marked AS (
        SELECT *, row_number() OVER loaded = 1 OR expense_status IS DISTINCT FROM lag(expense_status) OVER loaded
                  OR amount_cents IS DISTINCT FROM lag(amount_cents) OVER loaded AS starts
        FROM valid_settlements WINDOW loaded AS (PARTITION BY tracking_no, settled_on ORDER BY file_id, row_no)),
    numbered AS (
        SELECT *, count(*) FILTER (starts) OVER loaded AS version_no
        FROM marked WINDOW loaded AS (PARTITION BY tracking_no, settled_on ORDER BY file_id, row_no)),
    counted AS (SELECT *, count(*) OVER (PARTITION BY tracking_no, settled_on, version_no) AS deliveries FROM numbered)
    SELECT tracking_no, settled_on, version_no, expense_status, amount_cents, file_id, arrived_at AS valid_from,
           lead(arrived_at) OVER (PARTITION BY tracking_no, settled_on ORDER BY version_no) AS valid_to, deliveries
    FROM counted WHERE starts
""")


def status_transitions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count expense status transitions across each shipment's stored rows followed by its pending rows.

    Returns the transition count ``n`` and the number of distinct ``shipments`` per ``from_status`` and ``to_status``.
    """
    return statuses.transitions(
        *_history_and_batch(spark, snapshot_dir),
        SETTLEMENTS,
        "expense_status",
        LOAD_ORDER,
    )


STATUS_TRANSITIONS_SQL = with_ctes("""
    SELECT from_status, expense_status AS to_status, count(*) AS n, count(DISTINCT tracking_no) AS shipments
    FROM (
        SELECT *, lag(expense_status) OVER timeline AS from_status
        FROM (SELECT * FROM settlement_history UNION ALL BY NAME SELECT * FROM valid_settlements)
        WINDOW timeline AS (PARTITION BY tracking_no ORDER BY file_id NULLS FIRST, row_no, settled_on)
        QUALIFY row_number() OVER timeline > 1)
    GROUP BY ALL
""")


def file_supersession(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count each pending extract's valid rows by outcome after all are loaded, to identify fully superseded files.

    A row is replaced within its own file, replaced by a later file, kept in the history only, or kept in the master.
    """
    return corrections.count_superseded_rows(
        *_history_and_batch(spark, snapshot_dir), SETTLEMENTS, "file_id"
    )


FILE_SUPERSESSION_SQL = with_ctes("""
    SELECT file_id, count(*) AS valid_rows, count(*) FILTER (fate = 1) AS replaced_in_file,
           count(*) FILTER (fate = 2) AS replaced_later, count(*) FILTER (fate = 3) AS history_only,
           count(*) FILTER (fate = 4) AS in_master
    FROM (
        SELECT v.file_id,
               CASE WHEN v.row_no < max(v.row_no) OVER (PARTITION BY tracking_no, v.settled_on, v.file_id) THEN 1
                    WHEN v.file_id < max(v.file_id) OVER (PARTITION BY tracking_no, v.settled_on) THEN 2
                    WHEN v.settled_on < date_trunc('month', m.settled_on) THEN 3 ELSE 4 END AS fate
        FROM valid_settlements v JOIN settlement_master_after m USING (tracking_no))
    GROUP BY ALL
""")
