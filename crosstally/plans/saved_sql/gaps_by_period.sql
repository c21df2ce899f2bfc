-- Every unmatched shipment. The columns period and gap make the report a summary and a section per month.
WITH s (number, business_date, amount) AS (
    SELECT string(IDENTIFIER(:settlements_key)), IDENTIFIER(:settlements_date), IDENTIFIER(:amount)
    FROM IDENTIFIER(:settlements)
), i (number, business_date, amount) AS (
    SELECT string(IDENTIFIER(:invoices_key)), IDENTIFIER(:invoices_date), IDENTIFIER(:amount) FROM IDENTIFIER(:invoices)
), gaps AS (
    SELECT
        if(i.number IS NULL, 'settlement_only', 'invoice_only') AS gap,
        coalesce(s.number, i.number) AS shipment_no,
        coalesce(s.business_date, i.business_date) AS business_date,
        coalesce(s.amount, i.amount) AS amount
    FROM s FULL JOIN i ON s.number = i.number
    WHERE s.number IS NULL OR i.number IS NULL
)
SELECT left(string(business_date), 7) AS period, gap, shipment_no, business_date, amount AS IDENTIFIER(:amount)
FROM gaps
ORDER BY period, gap, business_date, shipment_no
