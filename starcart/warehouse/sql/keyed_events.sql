-- The flat events with the natural keys of the star schema and their items as a list.
SELECT e.*, ids.transaction_id AS orden_id, urls.url,
       CASE WHEN strftime(try_strptime(event_date, '%Y%m%d'), '%Y%m%d') = event_date
            THEN TRY_CAST(event_date AS BIGINT) END AS fecha_id,
       {'tipo': nullif(device_category, ''),
        'sistema_operativo': CASE WHEN lower(device_operating_system) = 'macintosh' THEN 'macOS'
                                  WHEN device_operating_system NOT IN ('', '<Other>', 'Web')
                                  THEN device_operating_system END,
        'navegador': nullif(nullif(device_web_info_browser, ''), '<Other>'),
        'canal': nullif(platform, ''),
        'canal_nombre': nullif(regexp_extract(device_web_info_browser_version, '^[^.]*'), ''),
        'brand': nullif(nullif(device_mobile_brand_name, ''), '<Other>'),
        'model': if(device_mobile_model_name NOT IN ('', '<Other>', 'Chrome', 'Safari', 'Edge', 'Firefox'),
                    device_mobile_model_name, NULL),
        'idioma': lower(nullif(nullif(device_language, ''), '<Other>'))[:2]} AS device,
       CASE WHEN device['sistema_operativo'] || device['navegador'] || device['canal']
                 || device['canal_nombre'] || device['brand'] || device['model'] || device['idioma'] IS NOT NULL
            THEN device['tipo'] END AS dispositivo_tipo,
       CASE WHEN NOT coalesce(json_valid(items), false) THEN []
            WHEN list_distinct(json_type(items, '$[*]')) = ['OBJECT']
            THEN from_json(items, '[{"item_id": "VARCHAR", "item_name": "VARCHAR", "item_brand": "VARCHAR",
                                     "item_category": "VARCHAR", "price": "VARCHAR", "quantity": "VARCHAR",
                                     "item_revenue": "VARCHAR"}]')
            ELSE [] END AS j_items
FROM events_flat e
LEFT JOIN ${normalize_transaction_ids} ids ON ids.raw_id = e.transaction_id
LEFT JOIN ${canonical_urls} urls ON urls.address = e.page_location
