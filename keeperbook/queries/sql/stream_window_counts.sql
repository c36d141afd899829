-- uses: program_calls
SELECT time_bucket(INTERVAL 10 MINUTE, date_time) AS window_start, instruction_type,
       count(*) AS deliveries, count(*) FILTER (NOT success) AS failed_deliveries,
       count(*) FILTER (epoch_us(received_at) - epoch_us(date_time) > 600000000) AS late_deliveries
FROM program_calls
WHERE is_keeper_type AND date_time IS NOT NULL
GROUP BY ALL
