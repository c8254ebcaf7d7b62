WITH events AS (
    SELECT *, list_reverse([entry.key FOR entry IN event_params]) AS keys,
           list_reverse([
               CASE WHEN entry.value IS NOT NULL THEN coalesce(
                   entry.value.string_value, entry.value.int_value::VARCHAR,
                   entry.value.float_value::VARCHAR, entry.value.double_value::VARCHAR,
                   '{"string_value": null, "int_value": null, "float_value": null, "double_value": null}'
               ) END
               FOR entry IN event_params
           ]) AS texts
    FROM ${kept_raw_events}
)
SELECT event_date, event_timestamp, event_name, user_pseudo_id, coalesce(to_json(items)::VARCHAR, 'null') AS items,
       user_first_touch_timestamp, platform, stream_id, event_bundle_sequence_id,
       texts[list_position(keys, 'session_engaged')] AS session_engaged,
       texts[list_position(keys, 'ga_session_number')] AS ga_session_number,
       texts[list_position(keys, 'page_location')] AS page_location,
       texts[list_position(keys, 'ga_session_id')] AS ga_session_id,
       texts[list_position(keys, 'engaged_session_event')] AS engaged_session_event,
       texts[list_position(keys, 'page_title')] AS page_title,
       texts[list_position(keys, 'page_referrer')] AS page_referrer,
       texts[list_position(keys, 'clean_event')] AS clean_event,
       texts[list_position(keys, 'engagement_time_msec')] AS engagement_time_msec,
       texts[list_position(keys, 'term')] AS term,
       texts[list_position(keys, 'all_data')] AS all_data,
       texts[list_position(keys, 'medium')] AS medium,
       texts[list_position(keys, 'source')] AS source,
       texts[list_position(keys, 'campaign')] AS campaign,
       texts[list_position(keys, 'debug_mode')] AS debug_mode,
       texts[list_position(keys, 'transaction_id')] AS transaction_id,
       texts[list_position(keys, 'value')] AS value,
       texts[list_position(keys, 'payment_type')] AS payment_type,
       texts[list_position(keys, 'currency')] AS currency,
       texts[list_position(keys, 'tax')] AS tax,
       texts[list_position(keys, 'gclid')] AS gclid,
       texts[list_position(keys, 'coupon')] AS coupon,
       texts[list_position(keys, 'promotion_name')] AS promotion_name,
       texts[list_position(keys, 'gclsrc')] AS gclsrc,
       texts[list_position(keys, 'shipping_tier')] AS shipping_tier,
       texts[list_position(keys, 'dcclid')] AS dcclid,
       user_ltv.revenue AS user_ltv_revenue,
       user_ltv.currency AS user_ltv_currency,
       device.category AS device_category,
       device.mobile_brand_name AS device_mobile_brand_name,
       device.mobile_model_name AS device_mobile_model_name,
       device.mobile_marketing_name AS device_mobile_marketing_name,
       device.mobile_os_hardware_model AS device_mobile_os_hardware_model,
       device.operating_system AS device_operating_system,
       device.operating_system_version AS device_operating_system_version,
       device.vendor_id AS device_vendor_id,
       device.advertising_id AS device_advertising_id,
       device.language AS device_language,
       device.is_limited_ad_tracking AS device_is_limited_ad_tracking,
       device.time_zone_offset_seconds AS device_time_zone_offset_seconds,
       device.web_info.browser AS device_web_info_browser,
       device.web_info.browser_version AS device_web_info_browser_version,
       geo.continent AS geo_continent,
       geo.sub_continent AS geo_sub_continent,
       geo.country AS geo_country,
       geo.region AS geo_region,
       geo.city AS geo_city,
       geo.metro AS geo_metro,
       ecommerce.total_item_quantity AS ecommerce_total_item_quantity,
       ecommerce.purchase_revenue_in_usd AS ecommerce_purchase_revenue_in_usd,
       ecommerce.purchase_revenue AS ecommerce_purchase_revenue,
       ecommerce.refund_value_in_usd AS ecommerce_refund_value_in_usd,
       ecommerce.refund_value AS ecommerce_refund_value,
       ecommerce.shipping_value_in_usd AS ecommerce_shipping_value_in_usd,
       ecommerce.shipping_value AS ecommerce_shipping_value,
       ecommerce.tax_value_in_usd AS ecommerce_tax_value_in_usd,
       ecommerce.tax_value AS ecommerce_tax_value,
       ecommerce.unique_items AS ecommerce_unique_items,
       ecommerce.transaction_id AS ecommerce_transaction_id
FROM events
