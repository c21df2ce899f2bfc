"""Tests that every query with a reference SQL definition returns exactly the same result as that SQL."""

import pyarrow as pa

from crosstally.queries import (
    corrections,
    drop_folder,
    ledgers,
    loading,
    matching,
    quality,
    reports,
    streams,
)
from tests.support.tables import to_multiset, parametrize_queries

SQL_BY_QUERY = {
    reports.run_saved_sql: reports.GAPS_BY_PERIOD_SQL,
    reports.sql_rows_per_feed: reports.ROWS_PER_FEED_SQL,
} | {
    query: getattr(module, f"{name.upper()}_SQL")
    for module in (
        reports,
        loading,
        drop_folder,
        quality,
        corrections,
        ledgers,
        matching,
        streams,
    )
    for name, query in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
}


def get_column_types(table):
    return [
        (field.name, field.type.id if pa.types.is_list(field.type) else field.type)
        for field in table.schema
    ]


@parametrize_queries(list(SQL_BY_QUERY), "awkward", "small", "empty")
def test_query_matches_reference_sql(query, answer, sql):
    expected = sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert get_column_types(answer) == get_column_types(expected)
    assert to_multiset(answer) == to_multiset(expected)


@parametrize_queries(list(SQL_BY_QUERY), "awkward")
def test_query_returns_rows_on_edge_case_snapshot(answer):
    assert answer.num_rows > 0
