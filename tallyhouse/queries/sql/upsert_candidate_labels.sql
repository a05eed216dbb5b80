SELECT candidate_label, false AS is_new FROM candidate_labels
UNION ALL
SELECT DISTINCT nome, true FROM {{stacked_records}}
WHERE NOT EXISTS (SELECT 1 FROM candidate_labels WHERE candidate_label = nome)
