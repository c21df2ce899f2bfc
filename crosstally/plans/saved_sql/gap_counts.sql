-- Gaps per direction and month. The column gap gives the report a section per direction.
WITH settled AS (SELECT string(IDENTIFIER(:settlements_key)) AS number, year, month FROM IDENTIFIER(:settlements)),
invoiced AS (SELECT string(IDENTIFIER(:invoices_key)) AS number, year, month FROM IDENTIFIER(:invoices)),
gaps AS (
    SELECT 'settlement_only' AS gap, year, month FROM settled LEFT ANTI JOIN invoiced USING (number)
    UNION ALL
    SELECT 'invoice_only', year, month FROM invoiced LEFT ANTI JOIN settled USING (number)
)
SELECT gap, year, month, count(*) AS n
FROM gaps
GROUP BY ALL
ORDER BY ALL
