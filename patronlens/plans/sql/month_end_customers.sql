-- Every customer at each of the last twelve month ends, with the revenue still exact.
WITH month_ends AS (
    SELECT last_day(range) AS as_of FROM range(DATE '2024-07-01', DATE '2025-07-01', INTERVAL 1 MONTH)
), totals AS (
    SELECT as_of, profile_id, min(processed_at) AS first_at, max(processed_at) AS last_at, count(id) AS frequency,
        sum(price) AS revenue, max(max(processed_at)) OVER (PARTITION BY as_of) AS clock
    FROM orders_typed JOIN month_ends ON processed_at::DATE <= as_of
    GROUP BY as_of, profile_id
), metrics AS (
    SELECT as_of, profile_id, frequency, revenue, revenue::VARCHAR::DOUBLE AS total_revenue,
        date_sub('day', last_at, clock) AS recency_days, date_sub('day', first_at, clock) AS lifespan
    FROM totals WHERE profile_id IS NOT NULL
), cutoffs AS (
    SELECT as_of, quantile_cont(total_revenue, [0.25, 0.75]) AS m,
        quantile_cont(recency_days::DOUBLE, [0.25, 0.75]) AS r
    FROM metrics GROUP BY as_of
)
SELECT metrics.*,
    CASE WHEN lifespan <= 30 AND frequency = 1 THEN 'New' WHEN recency_days > 30 THEN 'Inactive' ELSE 'Returning'
    END AS audience_type,
    CASE WHEN total_revenue >= m[2] AND frequency >= 5 THEN 'VIP'
        WHEN total_revenue <= m[1] AND total_revenue < m[2] THEN 'At Risk'
        WHEN recency_days >= r[2] AND recency_days > r[1] THEN 'At Risk'
        ELSE 'Loyal' END AS macro_segment,
    format('{}_{}_Purchase {}', macro_segment, audience_type, if(frequency >= 5, '5+', frequency::VARCHAR))
        AS name_of_segment,
    round_even(
        total_revenue / nullif(frequency, 0) * (frequency / (greatest(lifespan, 1) / 365)) * 3
            * CASE WHEN recency_days > 60 THEN 0.1 WHEN recency_days > 30 THEN 0.5 ELSE 1 END * 100, 0
    ) / 100 AS predicted_cltv
FROM metrics JOIN cutoffs USING (as_of)
