WITH customers AS (
    SELECT macro_segment, coalesce(engagement_level, 'Not Active') AS engagement_level, EXISTS (
        SELECT 1 FROM orders_typed o
        WHERE o.profile_id = s.profile_id AND processed_at::DATE BETWEEN '2025-04-01' AND '2025-06-30'
    ) AS bought
    FROM segment_backfill s LEFT JOIN engagement_backfill USING (as_of, profile_id)
    WHERE as_of = '2025-03-31'
), rates AS (SELECT macro_segment, avg(bought::INT) AS usual FROM customers GROUP BY macro_segment)
SELECT macro_segment, engagement_level, count(*) AS customers, count(*) FILTER (bought) AS buyers,
    avg(bought::INT) AS purchase_rate, purchase_rate / nullif(usual, 0) AS lift
FROM customers JOIN rates USING (macro_segment)
GROUP BY macro_segment, engagement_level, usual
