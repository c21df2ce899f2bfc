-- Settlements that need following up and have no invoice in any month. A null status needs following up.
WITH invoiced AS (SELECT string(IDENTIFIER(:invoices_key)) AS _number FROM IDENTIFIER(:invoices))
SELECT *
FROM IDENTIFIER(:settlements)
LEFT ANTI JOIN invoiced ON string(IDENTIFIER(:settlements_key)) = invoiced._number
WHERE string(IDENTIFIER(:status)) IS DISTINCT FROM 'No Difference'
ORDER BY IDENTIFIER(:settlements_date), IDENTIFIER(:settlements_key)
