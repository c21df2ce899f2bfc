-- Invoices without a settlement, of whatever status, in any month.
WITH settled AS (SELECT string(IDENTIFIER(:settlements_key)) AS _number FROM IDENTIFIER(:settlements))
SELECT *
FROM IDENTIFIER(:invoices)
LEFT ANTI JOIN settled ON string(IDENTIFIER(:invoices_key)) = settled._number
ORDER BY IDENTIFIER(:invoices_date), IDENTIFIER(:invoices_key)
