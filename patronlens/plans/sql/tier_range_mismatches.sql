WITH figures(figure, label, amount, low, high) AS (
    SELECT 'frequency', f_tier, frequency, frequency_min, frequency_max FROM customer_segments
    UNION ALL SELECT 'monetary', m_tier, total_revenue, monetary_min, monetary_max FROM customer_segments
    UNION ALL SELECT 'recency', r_tier, recency_days, recency_min, recency_max FROM customer_segments
    UNION ALL SELECT 'ces', engagement_level, ces_score, ces_min, ces_max FROM customer_segments
)
SELECT figure, label, count(*) AS customers, count(*) FILTER (amount < low) AS below_range,
    count(*) FILTER (amount > high) AS above_range
FROM figures
GROUP BY figure, label
