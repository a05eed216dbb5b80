SELECT * FROM {{reelection_summary}}
