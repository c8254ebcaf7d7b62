SELECT event_date, 'events_' || event_date AS shard_name, count(*) AS event_count,
       coalesce(sum(len(items)), 0)::BIGINT AS item_count,
       min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp
FROM raw_events
GROUP BY event_date
