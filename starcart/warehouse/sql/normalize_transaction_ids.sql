SELECT e.transaction_id AS raw_id,
       CASE WHEN regexp_full_match(raw_id, '[0-9eE.+]+') THEN TRY_CAST(raw_id AS DECIMAL(38, 0))::VARCHAR
            WHEN NOT regexp_full_match(raw_id, ' *') THEN raw_id END AS transaction_id,
       count(*) AS event_count
FROM events_flat e
WHERE e.transaction_id IS NOT NULL
GROUP BY e.transaction_id
