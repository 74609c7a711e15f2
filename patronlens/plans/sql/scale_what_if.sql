WITH placed AS (
    SELECT engagement_level, round(raw_score - min_score, 9)::DECIMAL(24, 9) AS above,
        round(quantile_cont(raw_score, 0.99) OVER () - min_score, 9)::DECIMAL(24, 9) AS width
    FROM raw_engagement_scores JOIN engagement_scores USING (profile_id)
)
SELECT engagement_level AS from_level,
    CASE WHEN width = 0 THEN 'Very Low'
        WHEN above * 100 >= 81 * width THEN 'Very High' WHEN above * 100 >= 61 * width THEN 'High'
        WHEN above * 100 >= 41 * width THEN 'Medium' WHEN above * 100 >= 21 * width THEN 'Low' ELSE 'Very Low'
    END AS to_level,
    count(*) AS members
FROM placed
GROUP BY from_level, to_level
