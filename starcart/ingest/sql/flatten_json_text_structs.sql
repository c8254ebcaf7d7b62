WITH objects AS (
    SELECT line_id,
           TRY_CAST(document ->> 'user_ltv' AS JSON) AS user_ltv,
           TRY_CAST(document ->> 'device' AS JSON) AS device,
           TRY_CAST(document ->> 'geo' AS JSON) AS geo,
           TRY_CAST(document ->> 'ecommerce' AS JSON) AS ecommerce
    FROM ${line_documents}
    WHERE document IS NOT NULL
)
SELECT line_id,
       TRY_CAST(user_ltv ->> '$.revenue' AS DOUBLE) AS user_ltv_revenue,
       user_ltv ->> '$.currency' AS user_ltv_currency,
       device ->> '$.category' AS device_category,
       device ->> '$.mobile_brand_name' AS device_mobile_brand_name,
       device ->> '$.mobile_model_name' AS device_mobile_model_name,
       device ->> '$.mobile_marketing_name' AS device_mobile_marketing_name,
       device ->> '$.mobile_os_hardware_model' AS device_mobile_os_hardware_model,
       device ->> '$.operating_system' AS device_operating_system,
       device ->> '$.operating_system_version' AS device_operating_system_version,
       device ->> '$.vendor_id' AS device_vendor_id,
       device ->> '$.advertising_id' AS device_advertising_id,
       device ->> '$.language' AS device_language,
       device ->> '$.is_limited_ad_tracking' AS device_is_limited_ad_tracking,
       TRY_CAST(device ->> '$.time_zone_offset_seconds' AS BIGINT) AS device_time_zone_offset_seconds,
       device ->> '$.web_info.browser' AS device_web_info_browser,
       device ->> '$.web_info.browser_version' AS device_web_info_browser_version,
       geo ->> '$.continent' AS geo_continent,
       geo ->> '$.sub_continent' AS geo_sub_continent,
       geo ->> '$.country' AS geo_country,
       geo ->> '$.region' AS geo_region,
       geo ->> '$.city' AS geo_city,
       geo ->> '$.metro' AS geo_metro,
       TRY_CAST(ecommerce ->> '$.total_item_quantity' AS BIGINT) AS ecommerce_total_item_quantity,
       TRY_CAST(ecommerce ->> '$.purchase_revenue_in_usd' AS DOUBLE) AS ecommerce_purchase_revenue_in_usd,
       TRY_CAST(ecommerce ->> '$.purchase_revenue' AS DOUBLE) AS ecommerce_purchase_revenue,
       TRY_CAST(ecommerce ->> '$.refund_value_in_usd' AS DOUBLE) AS ecommerce_refund_value_in_usd,
       TRY_CAST(ecommerce ->> '$.refund_value' AS DOUBLE) AS ecommerce_refund_value,
       TRY_CAST(ecommerce ->> '$.shipping_value_in_usd' AS DOUBLE) AS ecommerce_shipping_value_in_usd,
       TRY_CAST(ecommerce ->> '$.shipping_value' AS DOUBLE) AS ecommerce_shipping_value,
       TRY_CAST(ecommerce ->> '$.tax_value_in_usd' AS DOUBLE) AS ecommerce_tax_value_in_usd,
       TRY_CAST(ecommerce ->> '$.tax_value' AS DOUBLE) AS ecommerce_tax_value,
       TRY_CAST(ecommerce ->> '$.unique_items' AS BIGINT) AS ecommerce_unique_items,
       ecommerce ->> '$.transaction_id' AS ecommerce_transaction_id
FROM objects
