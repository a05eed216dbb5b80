SELECT
    clean_name AS name, year, coalesce(nullif(clean_title, ''), clean_name) AS title,
    package ->> 'metadata_modified' AS metadata_modified, min(fetched_at) OVER dataset AS first_seen,
    fetched_at AS last_seen
FROM {{search_listings}}
WHERE ok AND year IS NOT NULL AND clean_name <> ''
WINDOW dataset AS (PARTITION BY clean_name)
QUALIFY row_number() OVER (dataset ORDER BY fetched_at DESC, search_id DESC, page_no DESC, position DESC) = 1
