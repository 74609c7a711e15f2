WITH cutoffs AS (
    SELECT 'frequency' AS metric, quantile_cont(frequency::DOUBLE, [0.25, 0.75]) AS cut FROM rfm_metrics
    UNION ALL SELECT 'recency_days', quantile_cont(recency_days::DOUBLE, [0.25, 0.75]) FROM rfm_metrics
    UNION ALL SELECT 'total_revenue', quantile_cont(total_revenue, [0.25, 0.75]) FROM rfm_metrics
)
SELECT metric, cut[1] AS low_value, cut[2] AS high_value,
    coalesce(round_even(cut[1], 0), 0)::BIGINT AS low_int, coalesce(round_even(cut[2], 0), 0)::BIGINT AS high_int
FROM cutoffs
