SELECT
    lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, source, count(*) AS queued,
    count(*) FILTER (coalesce(downloaded, 0) = 0) AS pending,
    first(url ORDER BY added_ts, url) FILTER (coalesce(downloaded, 0) = 0) AS next_url,
    (SELECT max(added_ts) FROM poll_queue) - min(added_ts) FILTER (coalesce(downloaded, 0) = 0) AS oldest_wait_seconds
FROM poll_queue
GROUP BY 1, 2
