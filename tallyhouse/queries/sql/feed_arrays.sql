-- Feed fetches with their body as a list of entries; null if it is no valid JSON array.
SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY' THEN json_extract(body, '$[*]') END AS entries
FROM poll_feeds
