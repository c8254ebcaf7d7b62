SELECT event_date, event_timestamp, event_name, user_pseudo_id,
       nullif(platform, '') AS platform, nullif(page_title, '') AS page_title,
       nullif(page_location, '') AS page_location, nullif(page_referrer, '') AS page_referrer,
       nullif(source, '') AS source, nullif(medium, '') AS medium, nullif(campaign, '') AS campaign,
       coalesce(TRY_CAST(regexp_extract(engagement_time_msec, '^\s*[+-]?[0-9]+\s*$') AS BIGINT), 0)
           AS engagement_time_msec,
       orden_id AS transaction_id,
       TRY_CAST(value AS DECIMAL(18, 2)) AS value, TRY_CAST(tax AS DECIMAL(18, 2)) AS tax,
       nullif(currency, '') AS currency,
       {'category': nullif(device_category, ''),
        'mobile_brand_name': nullif(device_mobile_brand_name, ''),
        'mobile_model_name': nullif(device_mobile_model_name, ''),
        'operating_system': nullif(device_operating_system, ''),
        'operating_system_version': nullif(device_operating_system_version, ''),
        'language': nullif(device_language, ''),
        'web_info': {'browser': nullif(device_web_info_browser, ''),
                     'browser_version': nullif(device_web_info_browser_version, '')}} AS j_device,
       {'continent': nullif(geo_continent, ''), 'sub_continent': nullif(geo_sub_continent, ''),
        'country': nullif(geo_country, ''), 'region': nullif(geo_region, ''),
        'city': nullif(geo_city, ''), 'metro': nullif(geo_metro, '')} AS j_geo,
       j_items
FROM ${keyed_events}
