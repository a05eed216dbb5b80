WITH failures AS (
    SELECT feed_url, fetched_at, fetched_at >= lag(fetched_at) OVER feed + INTERVAL 90 MINUTE AS after_gap
    FROM {{feed_arrays}}
    WHERE entries IS NULL
    WINDOW feed AS (PARTITION BY feed_url ORDER BY fetched_at)
), chained AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY feed_url ORDER BY fetched_at) AS outage FROM failures
)
SELECT feed_url, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure, count(*) AS failed_fetches
FROM chained
GROUP BY feed_url, outage
