WITH fields AS (
    SELECT line_id, document, document ->> 'event_date' AS event_date,
           CASE WHEN regexp_full_match(document ->> 'event_timestamp', '[+-]?[0-9]+')
                THEN TRY_CAST(document ->> 'event_timestamp' AS BIGINT) END AS event_timestamp,
           document ->> 'event_name' AS event_name, document ->> 'user_pseudo_id' AS user_pseudo_id,
           json_array_length(document, '$.event_params')::INT AS param_count
    FROM ${line_documents}
), classified AS (
    SELECT line_id,
           CASE WHEN document IS NULL THEN 'malformed'
                WHEN json_type(document, '$.event_params') IS DISTINCT FROM 'ARRAY' THEN 'missing_params'
                WHEN event_name <> '' AND event_timestamp IS NOT NULL
                     AND strftime(try_strptime(event_date, '%Y%m%d'), '%Y%m%d') = event_date THEN 'ok'
                ELSE 'bad_field' END AS status,
           * EXCLUDE (line_id, document)
    FROM fields
)
SELECT * FROM classified WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM classified WHERE status <> 'ok'
