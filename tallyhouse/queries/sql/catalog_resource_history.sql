WITH listed AS (
    SELECT
        clean_name AS package_name, resource ->> 'id' AS resource_id, fetched_at, (resource ->> 'size')::BIGINT AS size,
        coalesce(resource ->> 'last_modified', '') AS last_modified
    FROM {{search_resources}}
    WHERE ok
), sightings AS (
    SELECT DISTINCT ON (package_name, resource_id, fetched_at) *
    FROM listed
    WHERE package_name <> '' AND resource_id <> '' AND size IS NOT NULL
    ORDER BY size DESC, last_modified DESC
), starts AS (
    SELECT * FROM sightings
    WINDOW history AS (PARTITION BY package_name, resource_id ORDER BY fetched_at)
    QUALIFY size IS DISTINCT FROM lag(size) OVER history OR last_modified <> lag(last_modified) OVER history
)
SELECT
    package_name, resource_id, (row_number() OVER versions)::INTEGER AS version, size, last_modified,
    fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY package_name, resource_id ORDER BY fetched_at)
