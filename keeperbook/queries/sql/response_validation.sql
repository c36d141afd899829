-- uses: verdicts
SELECT response_id, window_start, verdict, len(instructions) AS instruction_count FROM verdicts
