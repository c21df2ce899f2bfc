-- The rows of each feed and the dates that they span. A feed without rows has no line.
SELECT feed, count(*) AS n, min(business_date) AS first_date, max(business_date) AS last_date
FROM (
    SELECT 'settlements' AS feed, IDENTIFIER(:settlements_date) AS business_date FROM IDENTIFIER(:settlements)
    UNION ALL
    SELECT 'invoices', IDENTIFIER(:invoices_date) FROM IDENTIFIER(:invoices)
)
GROUP BY feed
ORDER BY feed
