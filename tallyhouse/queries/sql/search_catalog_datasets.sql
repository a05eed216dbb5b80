WITH datasets AS (
    SELECT
        search_id, page_no, position, year, coalesce(nullif(clean_title, ''), clean_name) AS title, clean_name AS name,
        'https://catalog.example' || CASE WHEN clean_name = '' THEN '' ELSE '/dataset/' || clean_name END AS url,
        package ->> 'metadata_modified' AS metadata_modified
    FROM {{search_listings}}
    WHERE reached AND year IS NOT NULL
        AND search_id NOT IN (SELECT search_id FROM {{search_pages}} WHERE reached AND NOT ok)
)
SELECT *, (row_number() OVER matches)::INTEGER AS sort_rank
FROM datasets
WINDOW matches AS (PARTITION BY search_id ORDER BY year DESC, title DESC, page_no, position)
