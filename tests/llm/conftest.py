import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def corpus_folders(tmp_path_factory, snapshot_folders):
    """Map corpus names to folders: two generated corpora, one with edge cases and one empty."""
    return snapshot_folders | {
        "awkward": corpora.write(
            tmp_path_factory.mktemp("awkward_corpus"), corpora.make_edge_case_tables()
        ),
        "empty": corpora.write(tmp_path_factory.mktemp("empty_corpus"), {}),
    }


@pytest.fixture(scope="session")
def outcomes(request, spark, corpus_folders):
    """Run the selected tests' corpus queries concurrently."""

    def run_query(query, snapshot):
        return query(spark.newSession(), corpus_folders[snapshot]).toArrow()

    cases = (
        item.callspec.params
        for item in request.session.items
        if "outcome" in item.fixturenames
    )
    unique_cases = dict.fromkeys((case["query"], case["snapshot"]) for case in cases)
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(run_query, *case) for case in unique_cases}


@pytest.fixture
def outcome(outcomes, query, snapshot):
    """Return the result of the test's ``query`` on its corpus as an Arrow table."""
    return outcomes[query, snapshot].result()


@pytest.fixture
def given(corpus_folders, snapshot):
    """Return a function that reads a table from the test's corpus as a list of rows."""
    return lambda name: pq.read_table(
        f"{corpus_folders[snapshot]}/{name}.parquet"
    ).to_pylist()


@pytest.fixture
def corpus_sql(corpus_folders, snapshot, given):
    """Yield a function that runs DuckDB SQL against the tables in the test's corpus."""
    doc_ids = {str(row["doc_id"]) for row in given("documents")} | {""}
    checksums = ", ".join(
        f"('{doc_id}', {zlib.crc32(doc_id.encode())})" for doc_id in doc_ids
    )
    with duckdb.connect() as connection:
        for name in corpora.SCHEMAS:
            columns = ", ".join(corpora.SCHEMAS[name])
            path = f"{corpus_folders[snapshot]}/{name}.parquet"
            connection.execute(f"CREATE VIEW {name} AS SELECT {columns} FROM '{path}'")
        lookup_sql = (
            f"SELECT crc FROM (VALUES {checksums}) t(known, crc) WHERE known = id"
        )
        connection.execute(f"CREATE MACRO crc32(id) AS ({lookup_sql})")
        yield connection.sql
