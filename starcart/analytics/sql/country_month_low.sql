SELECT * FROM ${country_month_conversion} WHERE conversion_rate_pct <= 30
