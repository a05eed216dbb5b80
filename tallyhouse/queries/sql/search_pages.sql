-- Saved search pages, with whether each is ok and whether its search's paging reaches it.
WITH parsed AS (
    SELECT
        * EXCLUDE (body),
        TRY_CAST(body AS JSON) AS response,
        coalesce((response -> 'success')::VARCHAR = 'true', false) AS ok,
        coalesce(json_extract(response, '$.result.results[*]'), []) AS packages
    FROM search_responses
), counted AS (
    SELECT
        *,
        sum(len(packages)) OVER (PARTITION BY search_id ORDER BY page_no) AS so_far,
        NOT ok OR len(packages) = 0 OR so_far >= coalesce((response ->> '$.result.count')::DOUBLE, 0) AS ends_search
    FROM parsed
)
SELECT *, coalesce(page_no <= min(page_no) FILTER (ends_search) OVER (PARTITION BY search_id), true) AS reached
FROM counted
