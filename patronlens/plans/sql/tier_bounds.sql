WITH ranges AS (
    SELECT profile_id,
        CASE f_tier WHEN 'High' THEN [f.high_int, NULL] WHEN 'Medium' THEN [f.low_int, f.high_int - 1]
            ELSE [0, f.low_int - 1] END AS orders,
        CASE m_tier WHEN 'High' THEN [m.high_int, NULL] WHEN 'Medium' THEN [m.low_int, m.high_int - 1]
            ELSE [0, m.low_int - 1] END AS money,
        CASE r_tier WHEN 'High' THEN [0, r.low_int] WHEN 'Medium' THEN [r.low_int + 1, r.high_int]
            ELSE [r.high_int + 1, NULL] END AS age,
        ces_min, ces_max
    FROM rfm_tiers JOIN customer_personas USING (profile_id) JOIN level_ranges ON level = engagement_level
    JOIN rfm_thresholds f ON f.metric = 'frequency'
    JOIN rfm_thresholds m ON m.metric = 'total_revenue'
    JOIN rfm_thresholds r ON r.metric = 'recency_days'
)
SELECT profile_id, orders[1] AS frequency_min, orders[2] AS frequency_max, money[1] AS monetary_min,
    money[2] AS monetary_max, age[1] AS recency_min, age[2] AS recency_max,
    ces_min, ces_max
FROM ranges
