SELECT
    year, cargo, CASE won_before WHEN true THEN 'incumbent' WHEN false THEN 'returning' ELSE 'newcomer' END AS standing,
    count(*) AS runs, count(*) FILTER (won) AS wins, avg(won::INTEGER) AS win_rate
FROM {{seat_runs}}
GROUP BY ALL
