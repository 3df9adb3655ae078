SELECT *, bool_or(status = 'error') OVER () AS run_failed
FROM (
    SELECT * FROM check_staging_models
    UNION ALL
    SELECT * FROM check_mart_models
    UNION ALL
    SELECT *, if(failures = 0, 'pass', severity)
    FROM (VALUES
        ('audit_orphan_sales', 'error', (SELECT count(*) FROM audit_orphan_sales WHERE layer = 'mart')),
        ('audit_sale_before_acquisition', 'error', (SELECT count(*) FROM audit_sale_before_acquisition)),
        ('audit_sold_twice', 'error', (SELECT count(*) FROM audit_sold_twice)),
        ('audit_service_interval', 'error', (SELECT count(*) FROM audit_service_interval WHERE layer = 'mart')),
        ('audit_order_totals', 'error', (SELECT count(*) FROM audit_order_totals WHERE layer = 'mart')),
        ('audit_line_arithmetic', 'warn', (SELECT count(*) FROM audit_line_arithmetic)),
        ('audit_overpayments', 'warn', (SELECT count(*) FROM audit_overpayments)),
        ('audit_salvage_certified', 'warn', (SELECT count(*) FROM audit_salvage_certified))
    ) AS audited (check_name, severity, failures)
)
