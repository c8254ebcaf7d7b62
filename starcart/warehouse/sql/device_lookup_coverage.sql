SELECT e.device.tipo AS tipo, count(*) AS event_count,
       count(d.device) FILTER (e.dispositivo_tipo IS NOT NULL) AS matched_strict,
       count(d.device) AS matched_null_safe
FROM ${keyed_events} e
LEFT JOIN ${stored_devices} d ON d.device IS NOT DISTINCT FROM e.device
GROUP BY ALL
