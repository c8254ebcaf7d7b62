WITH dated AS (
    SELECT *, make_timestamp(event_timestamp)::DATE AS event_day FROM raw_events
), keys AS (
    SELECT event_day, bool_or(event_date = strftime(event_day, '%Y%m%d')) AS on_time,
           count(*) FILTER (event_date <> strftime(event_day, '%Y%m%d')) AS late
    FROM dated
    GROUP BY event_day, user_pseudo_id, event_timestamp, event_name
)
SELECT event_day, count(*) FILTER (on_time) AS stored_before, sum(late)::BIGINT AS late_rows,
       count(*) FILTER (NOT on_time) AS added, count(*) AS stored_after
FROM keys
GROUP BY event_day
