-- Settlements per expense status in one month of all years, March unless another is given, and their total.
WITH counts AS (
    SELECT string(IDENTIFIER(:status)) AS expense_status, count(*) AS n
    FROM IDENTIFIER(:settlements)
    WHERE month = :month
    GROUP BY ALL
)
SELECT expense_status, n
FROM (
    SELECT true AS is_total, 'TOTAL' AS expense_status, coalesce(sum(n), 0) AS n FROM counts
    UNION ALL
    SELECT false, * FROM counts
)
ORDER BY n DESC, is_total DESC, expense_status
