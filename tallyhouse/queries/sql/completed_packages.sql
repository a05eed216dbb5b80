-- Listed packages with the resources that count for them, and where these come from.
WITH lookups AS (
    SELECT DISTINCT ON (package_name) package_name AS clean_name, TRY_CAST(body AS JSON) AS lookup
    FROM detail_responses
    ORDER BY fetched_at DESC, response_id DESC
), packages AS (
    SELECT *, coalesce(json_extract(package, '$.resources[*]'), []) AS listed FROM {{search_listings}} WHERE ok
)
SELECT
    search_id, page_no, position, clean_name, year, reached,
    CASE
        WHEN clean_name = '' OR list_bool_and([json_exists(resource, '$.size') FOR resource IN listed]) THEN 'search'
        WHEN (lookup -> 'success')::VARCHAR = 'true' THEN 'detail'
        ELSE 'fallback'
    END AS origin,
    CASE WHEN origin = 'detail' THEN json_extract(lookup, '$.result.resources[*]') ELSE listed END AS resources
FROM packages LEFT JOIN lookups USING (clean_name)
