WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), edited AS (
    SELECT word, place, left(word, place) || substring(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other FROM edited a JOIN edited b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM edited
    UNION SELECT rest, word FROM edited
), neighbours AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM near JOIN words ON words.word = other GROUP BY near.word
), forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
        if(best_n >= 2 * n, best, NULL) AS form, if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN neighbours USING (word)
), roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN roots ON roots.word = forms.form
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
