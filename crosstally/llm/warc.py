"""Read and write WARC archives. Files are distributed across executors and streamed one record at a time."""

from __future__ import annotations

import io
import itertools
import logging
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crosstally.functions.columns import total
from crosstally.llm.tables import BATCH_BYTES, Batches, text_batches
from crosstally.llm.warc_records import serialize_record, recover_records
from crosstally.sources import blobs, paths
from crosstally.workspace import scratch_tables, write_table

logger = logging.getLogger(__name__)

# Standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")

_ENTRY_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
        ("fault", pa.string()),
    ]
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new folder, with one archive per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a response record
    and its duplicates get revisit records. Rows with a null id, and all rows tied for the smallest id, are responses.
    Null html is written as an empty payload. The header for a null url or id is omitted, and spaces and control
    characters in a url are percent-encoded.

    Returns the manifest, also stored in the folder: each ``archive`` with its number of ``records``.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    normalized = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        html.cast("binary").alias("text"),
        F.sha2(html, 256).alias("digest"),
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with scratch_tables(spark) as stage:
        # Find duplicates by digest alone, then join payloads by page so that large duplicate groups do not cause skew.
        digests = stage(
            normalized.where(F.octet_length("text") >= min_revisit_bytes).select(
                "page_id", "digest"
            )
        )
        groups = digests.groupBy("digest").agg(
            F.min("page_id").alias("original"), F.count("page_id").alias("n")
        )
        duplicates = digests.join(stage(groups.where("n > 1").drop("n")), "digest")
        revisits = stage(duplicates.where("page_id > original").distinct())
        write_partition = partial(
            _write_archive, paths.qualify_path(spark, folder), date
        )
        manifest = normalized.join(revisits, ["page_id", "digest"], "left").mapInArrow(
            write_partition, "archive string, records long"
        )
        return write_table(manifest, paths.join(folder, "manifest"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder, continuing past any corrupt data.

    Returns one row per record or gap, with its ``archive`` and its ``start`` and ``end`` byte offsets. A record has
    ``headers`` keyed by lowercase name, a ``payload`` (its block without any HTTP header) and a null ``fault``. A gap
    is a byte range that failed validation, and has only a ``fault``. Empty files produce no rows.

    Validation covers gzip checksums, the version line, header syntax, required headers, the content length and the
    block digest. A complete record embedded in a corrupt uncompressed one is indistinguishable from a real record and
    is returned. Files compressed as a single gzip member are also streamed. If corrupt, such a file is reported as one
    gap, but if several of its records still decompress and match their digests, they are returned as well.
    """
    # Spark lists the files and partitions them by size. The content column is not selected, so it is never loaded.
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(paths.escape_glob(folder))
    )
    return files.select("path").mapInArrow(
        _read_entry_batches, from_arrow_schema(_ENTRY_SCHEMA)
    )


def quarantine_gaps(entries: DataFrame, folder: str) -> DataFrame:
    """Write the gaps in ``entries`` to a new Parquet table in ``folder`` and return the valid records."""
    gaps = write_table(
        entries.where("fault IS NOT NULL").select("archive", "start", "end", "fault"),
        folder,
    )
    gap_count, gap_bytes = gaps.agg(
        F.count("*"), total(F.col("end") - F.col("start"))
    ).first()
    if gap_count:
        logger.warning(
            "Quarantined %d bytes in %d gaps; they are listed in %s",
            gap_bytes,
            gap_count,
            folder,
        )
    return entries.where("fault IS NULL").drop("fault")


def get_header(name: str) -> Column:
    """Return the named header of a record from `read_archives`, or null if it is missing."""
    return F.try_element_at("headers", F.lit(name.lower()))


def _write_archive(folder: str, date: str, batches: Batches) -> Batches:
    """Write a partition to a file named by partition id, so that a task retry overwrites the whole file."""
    pages = (page for batch in text_batches(batches) for page in batch.to_pylist())
    first_page = next(pages, None)
    if first_page is None:
        return
    archive = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    record_count = 0
    with blobs.create(archive) as stream:
        for page in itertools.chain([first_page], pages):
            stream.write(_build_page_record(date, **page))
            record_count += 1
    yield pa.record_batch({"archive": [archive], "records": [record_count]})


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    text: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    def make_record_id(page_key: int | str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_key} {digest}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(url if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _INVALID_HEADER_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return serialize_record(headers, _HTTP_HEAD % len(text) + text)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
    }
    return serialize_record(headers, _HTTP_HEAD % len(text))


def _read_entry_batches(batches: Batches) -> Batches:
    buffer, buffered_bytes = [], 0
    for entry in _iter_entries(batches):
        buffer.append(entry)
        buffered_bytes += len(entry["payload"] or b"") + entry["end"] - entry["start"]
        if buffered_bytes > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)


def _iter_entries(batches: Batches) -> Iterator[dict]:
    for archive in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, path = blobs.locate(archive)
        with io.BufferedReader(
            file_system.open_input_file(path), BATCH_BYTES
        ) as stream:
            yield from (
                {"archive": archive, **entry._asdict()}
                for entry in recover_records(stream)
            )
