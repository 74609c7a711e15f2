WITH placed AS (
    SELECT *, date_trunc('month', min(processed_at) OVER (PARTITION BY profile_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, processed_at)::INT AS month_offset
    FROM orders_typed WHERE profile_id IS NOT NULL AND processed_at IS NOT NULL
), sizes AS (SELECT cohort_month, count(DISTINCT profile_id) AS cohort_size FROM placed GROUP BY cohort_month)
SELECT cohort_month, month_offset, cohort_size, count(DISTINCT profile_id) AS buyers, buyers / cohort_size AS retention,
    sum(sum(price)) OVER (PARTITION BY cohort_month ORDER BY month_offset) / cohort_size AS value_per_customer
FROM placed JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size
