-- uses: ingest_responses
SELECT * EXCLUDE (window_date) FROM ingest_responses
