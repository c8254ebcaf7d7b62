SELECT * FROM (VALUES
    ('bought_together', (SELECT count(*) FROM ${bought_together})),
    ('most_abandoned_month', (SELECT count(*) FROM ${most_abandoned_month})),
    ('most_abandoned_week', (SELECT count(*) FROM ${most_abandoned_week})),
    ('best_sellers', (SELECT count(*) FROM ${best_sellers})),
    ('worst_sellers', (SELECT count(*) FROM ${worst_sellers})),
    ('sales_by_category', (SELECT count(*) FROM ${sales_by_category})),
    ('top_categories_month', (SELECT count(*) FROM ${top_categories_month})),
    ('abandoned_carts', (SELECT count(*) FROM ${abandoned_carts})),
    ('avg_ticket', (SELECT count(*) FROM ${avg_ticket})),
    ('ticket_trend_week', (SELECT count(*) FROM ${ticket_trend_week})),
    ('revenue_by_device', (SELECT count(*) FROM ${revenue_by_device})),
    ('conversion_by_week', (SELECT count(*) FROM ${conversion_by_week})),
    ('conversion_by_country', (SELECT count(*) FROM ${conversion_by_country})),
    ('abandonment_total', (SELECT count(*) FROM ${abandonment_total})),
    ('abandonment_by_device', (SELECT count(*) FROM ${abandonment_by_device})),
    ('abandonment_by_week', (SELECT count(*) FROM ${abandonment_by_week})),
    ('abandonment_by_device_week', (SELECT count(*) FROM ${abandonment_by_device_week})),
    ('abandonment_wow', (SELECT count(*) FROM ${abandonment_wow})),
    ('conversion_by_source', (SELECT count(*) FROM ${conversion_by_source})),
    ('ticket_by_source', (SELECT count(*) FROM ${ticket_by_source})),
    ('country_month_conversion', (SELECT count(*) FROM ${country_month_conversion})),
    ('country_month_low', (SELECT count(*) FROM ${country_month_low}))
) AS counts (report, row_count)
