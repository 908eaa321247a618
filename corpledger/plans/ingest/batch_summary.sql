-- uses: ingest_run_verdicts
SELECT * FROM ingest_run_verdicts WHERE total > 0
