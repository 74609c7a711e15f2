WITH sorted AS (
    SELECT count(*) - 1 AS last_rank, unnest([10, 20, 25, 40]) AS bottom_percent,
        [list(revenue ORDER BY revenue), list(recency_days ORDER BY recency_days)]::DECIMAL(28, 9)[][] AS series
    FROM rfm_metrics JOIN customer_totals USING (profile_id)
), cutoffs AS (
    SELECT bottom_percent, unnest([3, 5, 10]) AS vip_purchase_min, [
        [v[p // 100 + 1] + (v[(p + 99) // 100 + 1] - v[p // 100 + 1]) * (p % 100) * 0.01
            FOR p IN [last_rank * bottom_percent, last_rank * (100 - bottom_percent)]]
        FOR v IN series
    ] AS cuts
    FROM sorted
), cells AS (
    SELECT *, cuts[1] AS m, cuts[2] AS r, unnest(['VIP', 'Loyal', 'At Risk']) AS macro_segment FROM cutoffs
), figures AS (
    SELECT t.frequency, revenue, recency_days FROM rfm_metrics JOIN customer_totals t USING (profile_id)
)
SELECT bottom_percent, vip_purchase_min, macro_segment, count(revenue) AS customers,
    coalesce(sum(revenue), 0)::DOUBLE AS total_revenue
FROM cells LEFT JOIN figures ON macro_segment = CASE
    WHEN revenue >= m[2] AND frequency >= vip_purchase_min THEN 'VIP'
    WHEN revenue <= m[1] AND revenue < m[2] THEN 'At Risk'
    WHEN recency_days >= r[2] AND recency_days > r[1] THEN 'At Risk'
    ELSE 'Loyal' END
GROUP BY ALL
