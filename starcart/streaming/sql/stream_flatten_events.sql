SELECT event_date, event_name, count(*) AS event_count, count(DISTINCT user_pseudo_id) AS user_count,
       count(source) AS with_source, count(device_web_info_browser) AS with_browser
FROM ${flatten_events}
GROUP BY ALL
