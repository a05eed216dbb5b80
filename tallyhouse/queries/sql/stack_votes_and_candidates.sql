WITH stacked AS {{stacked_records}}
SELECT * FROM stacked
UNION ALL
SELECT * REPLACE ('mirror' AS origin) FROM stacked
WHERE ano IN (SELECT ano FROM stacked GROUP BY ano HAVING count(DISTINCT origin) = 1)
