-- Every page with its number of events and its most frequent title.
SELECT url, first(page_title ORDER BY events DESC, page_title) FILTER (page_title <> '') AS nombre,
       sum(events)::BIGINT AS event_count
FROM (SELECT url, page_title, count(*) AS events FROM ${keyed_events} WHERE url IS NOT NULL GROUP BY ALL)
GROUP BY url
