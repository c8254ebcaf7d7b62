-- Surrogate keys may be given out in any order; these follow the natural key.
SELECT row_number() OVER (ORDER BY device) AS id, device.*
FROM (SELECT DISTINCT device FROM ${keyed_events})
