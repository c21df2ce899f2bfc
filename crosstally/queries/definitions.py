"""Shared DuckDB common table expressions (CTEs) for the reference SQL implementations of the queries."""

from __future__ import annotations

import re


def strip_whitespace_sql(expr: str) -> str:
    return (
        rf"regexp_replace({expr}, '^[\pZ\t-\r\x{{85}}]+|[\pZ\t-\r\x{{85}}]+$', '', 'g')"
    )


def parse_date_sql(expr: str, date_format: str) -> str:
    """Build SQL that parses ``expr`` as a ``year_month``, ``iso``, ``month_first`` or ``day_first`` date."""
    time_pattern = r"(?: ([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d))?)?"
    year_last_pattern = rf"(\d\d?)[-/.](\d\d?)[-/.](\d{{4}}){time_pattern}"
    pattern, date_groups = {
        "year_month": (r"(\d{4})(\d\d)()()()()", (1, 2, 3)),
        "iso": (rf"(\d{{4}})-(\d\d)-(\d\d){time_pattern}", (1, 2, 3)),
        "month_first": (year_last_pattern, (3, 1, 2)),
        "day_first": (year_last_pattern, (3, 2, 1)),
    }[date_format]
    year, month, day, *time_parts = (
        f"('0' || regexp_extract({strip_whitespace_sql(expr)}, '^{pattern}$', {group}))::INT"
        for group in (*date_groups, 4, 5, 6)
    )
    day = "1" if date_format == "year_month" else day
    return f"try(make_timestamp(nullif({year}, 0), {month}, {day}, {', '.join(time_parts)}))"


_SHARED_CTES = {
    "settlement_master": """
        SELECT *, year(settled_on)::INT AS year, month(settled_on)::INT AS month FROM settlement_history
        QUALIFY settled_on = max(settled_on) OVER (PARTITION BY tracking_no)""",
    "invoice_master": """
        SELECT *, year(invoiced_on)::INT AS year, month(invoiced_on)::INT AS month FROM invoice_history
        QUALIFY invoiced_on = max(invoiced_on) OVER (PARTITION BY waybill_no)""",
    "both_histories": """
        SELECT 'settlements' AS feed, tracking_no AS shipment_no, settled_on AS business_date, amount_cents
        FROM settlement_history
        UNION ALL SELECT 'invoices', waybill_no, invoiced_on, amount_cents FROM invoice_history""",
    "both_masters": """
        SELECT 'settlements' AS feed, tracking_no AS shipment_no, settled_on AS business_date,
               year, month, service, weight_g, amount_cents FROM settlement_master
        UNION ALL
        SELECT 'invoices', waybill_no, invoiced_on, year, month, service, weight_g, amount_cents FROM invoice_master""",
    "settlement_gaps": """
        SELECT * FROM settlement_master WHERE tracking_no NOT IN (SELECT waybill_no FROM invoice_history)""",
    "invoice_gaps": """
        SELECT * FROM invoice_master WHERE waybill_no NOT IN (SELECT tracking_no FROM settlement_history)""",
    "all_gaps": """
        SELECT *, strftime(business_date, '%Y-%m') AS period FROM (
            SELECT 'settlement_only' AS gap, tracking_no AS shipment_no, settled_on AS business_date,
                   year, month, amount_cents FROM settlement_gaps
            UNION ALL SELECT 'invoice_only', waybill_no, invoiced_on, year, month, amount_cents FROM invoice_gaps)""",
    "dated_settlements": f"SELECT *, {parse_date_sql('settlement_month', 'year_month')} AS settled_on FROM settlement_rows",
    "dated_invoices": f"""
        SELECT *, coalesce({parse_date_sql("invoice_date", "iso")}, {parse_date_sql("invoice_date", "day_first")}) AS invoiced_on
        FROM invoice_rows""",
    "dated_surcharges": f"""
        SELECT *, coalesce(iso, month_first, day_first) AS charged_on FROM (
            SELECT *, {parse_date_sql("charge_date", "iso")} AS iso, {parse_date_sql("charge_date", "month_first")} AS month_first,
                   {parse_date_sql("charge_date", "day_first")} AS day_first
            FROM surcharge_rows)""",
    "valid_settlements": "SELECT * FROM dated_settlements WHERE tracking_no IS NOT NULL AND settled_on IS NOT NULL",
    "valid_invoices": "SELECT * FROM dated_invoices WHERE waybill_no IS NOT NULL AND invoiced_on IS NOT NULL",
    "both_pending": """
        SELECT *, CASE WHEN raw_key IS NULL THEN 'null_key' WHEN business_date IS NULL THEN 'bad_date' END AS reason
        FROM (
            SELECT 'settlements' AS feed, file_id, row_no, arrived_at, tracking_no AS raw_key,
                   settlement_month AS raw_date, settled_on AS business_date, amount_cents FROM dated_settlements
            UNION ALL
            SELECT 'invoices', file_id, row_no, arrived_at, waybill_no, invoice_date, invoiced_on, amount_cents
            FROM dated_invoices)""",
    "settlement_winners": """
        SELECT * FROM valid_settlements
        QUALIFY row_number() OVER (PARTITION BY tracking_no, settled_on ORDER BY file_id DESC, row_no DESC) = 1""",
    "invoice_winners": """
        SELECT *, count(*) OVER same_slot AS copies FROM valid_invoices
        WINDOW same_slot AS (PARTITION BY waybill_no, date_trunc('month', invoiced_on))
        QUALIFY row_number() OVER (same_slot ORDER BY file_id DESC, row_no DESC) = 1""",
    "settlements_after": """
        SELECT * FROM settlement_winners
        UNION ALL BY NAME
        SELECT * FROM settlement_history h ANTI JOIN settlement_winners w
          ON w.tracking_no = h.tracking_no AND w.settled_on = date_trunc('month', h.settled_on)""",
    "invoices_after": """
        SELECT * FROM invoice_winners
        UNION ALL BY NAME
        SELECT * FROM invoice_history h ANTI JOIN invoice_winners w
          ON w.waybill_no = h.waybill_no AND date_trunc('month', w.invoiced_on) = date_trunc('month', h.invoiced_on)""",
    "settlement_master_after": """
        SELECT *, year(settled_on)::INT AS year, month(settled_on)::INT AS month FROM settlements_after
        QUALIFY settled_on = max(settled_on) OVER (PARTITION BY tracking_no)""",
    "invoice_master_after": """
        SELECT *, year(invoiced_on)::INT AS year, month(invoiced_on)::INT AS month FROM invoices_after
        QUALIFY invoiced_on = max(invoiced_on) OVER (PARTITION BY waybill_no)""",
    "surcharge_master": """
        SELECT parcel_no, fee_code, charged_on, amount_cents,
               year(charged_on)::INT AS year, month(charged_on)::INT AS month
        FROM dated_surcharges WHERE NOT isnan(parcel_no) AND fee_code IS NOT NULL AND charged_on IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY parcel_no, fee_code ORDER BY year DESC, month DESC, file_id DESC, row_no DESC)""",
    "routed_extracts": """
        SELECT e.*, f.*, list_filter(coalesce(headers, []), lambda name: name IS NOT NULL) AS available
        FROM extract_files e JOIN feeds f ON contains(lower(file_name), lower(name_pattern))
        QUALIFY match_order = min(match_order) OVER (PARTITION BY file_id)""",
}


def with_ctes(sql: str) -> str:
    """Return a complete statement that defines the shared CTEs ``sql`` depends on, directly or transitively."""
    required_ctes: dict[str, str] = {}
    for name, definition in reversed(_SHARED_CTES.items()):
        if re.search(rf"\b{name}\b", " ".join([sql, *required_ctes.values()])):
            required_ctes[name] = definition
    cte_sql = ",\n".join(
        f"{name} AS ({definition})"
        for name, definition in reversed(required_ctes.items())
    )
    return f"WITH {cte_sql}\nSELECT * FROM ({sql})" if required_ctes else sql
