WITH cells AS (
    SELECT member.key AS column_name, member.type AS kind, member.value ->> '$' AS content
    FROM (SELECT to_json(e) AS document FROM events_flat e), json_each(document) AS member
)
SELECT column_name, count(kind) AS row_count,
       count(*) FILTER (kind = 'NULL') AS null_count,
       count(*) FILTER (content = '') AS empty_count,
       coalesce(sum(length(content)) FILTER (kind = 'VARCHAR'), 0)::BIGINT AS char_count
FROM (DESCRIBE events_flat) LEFT JOIN cells USING (column_name)
GROUP BY column_name
