SELECT profile_id, frequency, recency_days, lifespan,
    CASE WHEN lifespan <= 30 AND frequency = 1 THEN 'New' WHEN recency_days > 30 THEN 'Inactive' ELSE 'Returning'
    END AS audience_type
FROM rfm_metrics
