-- Each page's host and path, and its longest fitting rule with that rule's verdict.
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), addresses AS (
    SELECT page_id, split_part(split_part(
        CASE WHEN contains(url, '://') THEN url[strpos(url, '://') + 3:] ELSE '' END, '#', 1), '?', 1) AS address
    FROM pages
), parts AS (
    SELECT page_id,
        translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        address[length(host) + 1:] AS path
    FROM addresses
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
