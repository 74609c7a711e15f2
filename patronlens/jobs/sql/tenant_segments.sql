WITH joined AS (
    SELECT c.*, coalesce(ces_score, 0) AS ces_score, coalesce(engagement_level, 'Not Active') AS engagement_level,
        [round_even(cut, 0)::BIGINT FOR cut IN f] AS f_int,
        [round_even(cut, 0)::BIGINT FOR cut IN m] AS m_int,
        [round_even(cut, 0)::BIGINT FOR cut IN r] AS r_int,
        coalesce(engagement_level IN ('High', 'Very High'), FALSE) AS is_engaged
    FROM tenant_customers c LEFT JOIN tenant_engagement_scores USING (tenant_id, profile_id)
)
SELECT tenant_id, profile_id, first_purchase_date, last_purchase_date, frequency, total_revenue, recency_days,
    lifespan, audience_type, f_tier, m_tier, r_tier, macro_segment, purchase_tier,
    round_even(total_revenue * 100, 0) / 100 AS historical_cltv, round_even(per_order * 100, 0) / 100 AS aov,
    predicted_cltv, format('{}_{}_Purchase {}', macro_segment, audience_type, purchase_tier) AS name_of_segment,
    ces_score, engagement_level,
    CASE WHEN is_engaged AND audience_type = 'Returning' THEN
            CASE macro_segment WHEN 'VIP' THEN 'Champions' WHEN 'Loyal' THEN 'Community Builders'
                ELSE 'Emotionally Engaged | Not Buying' END
        WHEN NOT is_engaged AND macro_segment = 'VIP' THEN 'High Value | Silent'
        WHEN NOT is_engaged AND macro_segment = 'At Risk' AND audience_type = 'Inactive' THEN 'Cold'
        ELSE format('{} {} ({})', macro_segment, audience_type, engagement_level) END AS persona_overlay,
    CASE f_tier WHEN 'High' THEN f_int[2] WHEN 'Medium' THEN f_int[1] ELSE 0 END AS frequency_min,
    CASE f_tier WHEN 'Medium' THEN f_int[2] - 1 WHEN 'Low' THEN f_int[1] - 1 END AS frequency_max,
    CASE m_tier WHEN 'High' THEN m_int[2] WHEN 'Medium' THEN m_int[1] ELSE 0 END AS monetary_min,
    CASE m_tier WHEN 'Medium' THEN m_int[2] - 1 WHEN 'Low' THEN m_int[1] - 1 END AS monetary_max,
    CASE r_tier WHEN 'Low' THEN r_int[2] + 1 WHEN 'Medium' THEN r_int[1] + 1 ELSE 0 END AS recency_min,
    CASE r_tier WHEN 'Medium' THEN r_int[2] WHEN 'High' THEN r_int[1] END AS recency_max,
    ces_min, ces_max
FROM joined JOIN level_ranges ON level = engagement_level
