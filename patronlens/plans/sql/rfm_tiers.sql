SELECT profile_id,
    CASE WHEN frequency >= f.high_value THEN 'High' WHEN frequency <= f.low_value THEN 'Low' ELSE 'Medium'
    END AS f_tier,
    CASE WHEN total_revenue >= m.high_value THEN 'High' WHEN total_revenue <= m.low_value THEN 'Low' ELSE 'Medium'
    END AS m_tier,
    CASE WHEN recency_days <= r.low_value THEN 'High' WHEN recency_days >= r.high_value THEN 'Low' ELSE 'Medium'
    END AS r_tier
FROM rfm_metrics
JOIN rfm_thresholds f ON f.metric = 'frequency'
JOIN rfm_thresholds m ON m.metric = 'total_revenue'
JOIN rfm_thresholds r ON r.metric = 'recency_days'
