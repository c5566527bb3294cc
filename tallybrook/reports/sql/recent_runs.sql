SELECT * FROM enrichment_runs ORDER BY id DESC LIMIT 5
