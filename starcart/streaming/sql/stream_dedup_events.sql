SELECT DISTINCT document ->> 'user_pseudo_id' AS user_pseudo_id,
       TRY_CAST(regexp_extract(document ->> 'event_timestamp', '^[+-]?[0-9]+$') AS BIGINT) AS event_timestamp,
       document ->> 'event_name' AS event_name
FROM ${line_documents}
WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_name IS NOT NULL
