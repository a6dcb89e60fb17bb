SELECT
    invoice_date,
    invoice_date::DATE AS sale_date,
    strftime(invoice_date, '%Y-%W') AS year_week,
    strftime(invoice_date, '%Y-%m') AS year_month
FROM invoice_lines
