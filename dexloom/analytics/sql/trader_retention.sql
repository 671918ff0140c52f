WITH active AS (
    SELECT DISTINCT sender, epoch_ms(created_at * 1000)::DATE AS day FROM exchange_event
    WHERE sender IS NOT NULL AND created_at IS NOT NULL
), cohorts AS (
    SELECT sender, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM active GROUP BY sender
)
SELECT cohort_day, (day - cohort_day)::INT AS days_since, count(*) AS active_traders, cohort_size,
    count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (sender) GROUP BY cohort_day, day, cohort_size
