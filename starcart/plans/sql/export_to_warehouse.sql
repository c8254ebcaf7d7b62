-- The flat table made here stands in for the stored one in the definitions that follow.
WITH events_flat AS MATERIALIZED (
    SELECT * FROM ${flatten_events}
    QUALIFY user_pseudo_id IS NULL OR row_number() OVER (
        PARTITION BY user_pseudo_id, event_timestamp, event_name ORDER BY event_bundle_sequence_id
    ) = 1
)
SELECT * FROM ${build_warehouse}
UNION ALL SELECT 'shards', count(*) FROM raw_events
UNION ALL SELECT 'events_flat', count(*) FROM events_flat
UNION ALL SELECT 'set_aside', count(*) - (SELECT count(*) FROM events_flat) FROM ${kept_raw_events}
