-- uses: feed_rows
SELECT * EXCLUDE (date_time) FROM feed_rows
