SELECT stage, count(*) AS failures
FROM (
    SELECT 'package_search' AS stage FROM {{search_pages}} WHERE reached AND NOT ok
    UNION ALL
    SELECT 'package_show' FROM {{completed_packages}} WHERE reached AND year IS NOT NULL AND origin = 'fallback'
)
GROUP BY stage
