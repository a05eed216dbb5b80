WITH entries AS {{race_entries}}
SELECT
    a.candidate_label AS name_a, b.candidate_label AS name_b, count(*) AS meetings,
    min(year) AS first_year, max(year) AS last_year,
    count(*) FILTER (a.votes > b.votes) AS a_ahead, count(*) FILTER (b.votes > a.votes) AS b_ahead
FROM entries AS a JOIN entries AS b USING (year, cargo, unit, turno)
WHERE turno = 1 AND a.candidate_label < b.candidate_label
GROUP BY 1, 2
HAVING count(DISTINCT year) > 1
