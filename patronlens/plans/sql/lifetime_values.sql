WITH unrounded AS (
    SELECT profile_id, total_revenue, total_revenue / nullif(frequency, 0) AS per_order,
        per_order * (frequency / (if(lifespan < 1, 1, lifespan) / 365)) * 3
            * CASE WHEN recency_days > 60 THEN 0.1 WHEN recency_days > 30 THEN 0.5 ELSE 1 END AS predicted
    FROM rfm_metrics
)
SELECT profile_id, round_even(total_revenue * 100, 0) / 100 AS historical_cltv,
    round_even(per_order * 100, 0) / 100 AS aov, round_even(predicted * 100, 0) / 100 AS predicted_cltv
FROM unrounded
