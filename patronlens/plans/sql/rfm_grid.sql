WITH cells AS (
    SELECT tiers[1 + range // 9] AS r_tier, tiers[1 + range // 3 % 3] AS f_tier, tiers[1 + range % 3] AS m_tier
    FROM (SELECT range, ['High', 'Medium', 'Low'] AS tiers FROM range(27))
), placed AS (
    SELECT r_tier, f_tier, m_tier, revenue, total_revenue AS spent, recency_days
    FROM rfm_tiers JOIN rfm_metrics USING (profile_id) JOIN customer_totals USING (profile_id)
)
SELECT r_tier, f_tier, m_tier, count(spent) AS customers, coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
    median(spent) AS median_revenue, median(recency_days::DOUBLE) AS median_recency_days
FROM cells LEFT JOIN placed USING (r_tier, f_tier, m_tier)
GROUP BY ALL
