SELECT party_label, false AS is_new FROM party_labels
UNION ALL
SELECT DISTINCT partido, true FROM {{stacked_records}}
WHERE NOT EXISTS (SELECT 1 FROM party_labels WHERE party_label = partido)
