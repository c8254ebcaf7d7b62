-- Every line with its payload as JSON, or null unless that is one complete object.
SELECT line_id,
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS document
FROM event_lines
