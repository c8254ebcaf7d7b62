WITH paused AS (
    SELECT user_pseudo_id, event_timestamp, event_name,
           event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
               AS pause
    FROM raw_events
    WHERE user_pseudo_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60000000)
              OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS session
    FROM paused
)
SELECT user_pseudo_id, min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp,
       count(*) AS event_count, count(*) FILTER (event_name = 'purchase') AS purchases
FROM numbered
GROUP BY user_pseudo_id, session
