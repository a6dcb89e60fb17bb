SELECT
    *,
    row_number() OVER (
        ORDER BY
            alert_date,
            severity DESC,
            list_position(['Profit', 'ConversionRate', 'RefundRate', 'InventoryInconsistency', 'MultiKPI_Anomaly'], kpi)
                NULLS LAST,
            kpi
    ) AS alert_no
FROM (SELECT alert_date, kpi, max(severity) AS severity, count(*) AS request_count FROM alert_requests GROUP BY ALL)
