SELECT user_pseudo_id, event_timestamp, event_name,
       min(event_bundle_sequence_id) AS event_bundle_sequence_id, count(*) AS copies
FROM raw_events
WHERE user_pseudo_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, 1
FROM raw_events
WHERE user_pseudo_id IS NULL
