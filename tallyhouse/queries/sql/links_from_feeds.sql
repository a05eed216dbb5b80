SELECT fetch_id, position::INTEGER AS position, entry ->> 'url' AS url, '538' AS source
FROM (SELECT fetch_id, generate_subscripts(entries, 1) AS position, unnest(entries) AS entry FROM {{feed_arrays}})
WHERE json_type(entry, '$.url') = 'VARCHAR' AND url <> ''
