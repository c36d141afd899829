-- uses: clean_rows
WITH active AS (
    SELECT DISTINCT keeper_address, date_trunc('week', activity_date)::DATE AS monday
    FROM clean_rows
), members AS (
    SELECT keeper_address, cohort_week, unnest(generate_series(
        0, ((SELECT max(monday) FROM active) - cohort_week) // 7
    ))::INT AS week_offset
    FROM (SELECT keeper_address, min(monday) AS cohort_week FROM active GROUP BY ALL)
)
SELECT cohort_week, week_offset, count(*) AS cohort_size, count(monday) AS active_keepers,
       count(monday) / count(*) AS retention
FROM members
LEFT JOIN active
    ON active.keeper_address = members.keeper_address AND monday = cohort_week + 7 * week_offset
GROUP BY ALL
