WITH addressed AS (
    SELECT
        *,
        regexp_replace(split_part(url, '#', 1), '(?i)^https?://', '') AS bare,
        regexp_replace(lower(split_part(bare, '/', 1)), '^www\.', '') || regexp_extract(bare, '(?s)/.*') AS address
    FROM poll_queue
)
SELECT
    url, address, first_value(url) OVER (same ORDER BY added_ts, url) AS keep_url, count(*) OVER same AS variants,
    coalesce(bool_or(downloaded = 1) OVER same, false) AS already_downloaded
FROM addressed
WINDOW same AS (PARTITION BY address)
QUALIFY variants > 1
