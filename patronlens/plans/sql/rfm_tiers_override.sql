WITH tiered AS (
    SELECT scenario, profile_id, frequency, r_tier, low_int, high_int,
        CASE WHEN total_revenue >= if(scenario = 'low', high_value, 500) THEN 'High'
            WHEN total_revenue <= if(scenario = 'high', low_value, 25) THEN 'Low'
            ELSE 'Medium' END AS m_tier
    FROM (SELECT *, unnest(['high', 'low', 'both']) AS scenario FROM rfm_metrics)
    JOIN rfm_tiers USING (profile_id)
    JOIN rfm_thresholds ON metric = 'total_revenue'
)
SELECT scenario, profile_id, m_tier,
    CASE WHEN m_tier = 'High' AND frequency >= 5 THEN 'VIP' WHEN 'Low' IN (m_tier, r_tier) THEN 'At Risk' ELSE 'Loyal'
    END AS macro_segment,
    CASE m_tier WHEN 'High' THEN high_int WHEN 'Medium' THEN low_int ELSE 0 END AS monetary_min,
    CASE m_tier WHEN 'Medium' THEN high_int - 1 WHEN 'Low' THEN low_int - 1 END AS monetary_max
FROM tiered
