SELECT
    invoice_no,
    invoice_date,
    upper(replace(
        regexp_replace(coalesce(stock_code, 'NAN'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 'ß', 'ss'
    )) AS stock_code,
    return_reason,
    CASE WHEN isfinite(refund_amount) THEN refund_amount END AS refund_amount,
    country,
    loaded_at,
    CASE return_reason
        WHEN 'damaged' THEN 'Damaged'
        WHEN 'WRONG ITEM' THEN 'Wrong Item'
        ELSE coalesce(return_reason, 'Unspecified')
    END AS return_reason_clean,
    invoice_date::DATE AS return_date
FROM return_lines
