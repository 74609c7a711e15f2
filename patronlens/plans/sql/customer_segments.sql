SELECT m.*, p.audience_type, f_tier, m_tier, r_tier, p.macro_segment, purchase_tier, historical_cltv, aov,
    predicted_cltv, name_of_segment, ces_score, engagement_level, persona_overlay, b.* EXCLUDE (profile_id)
FROM rfm_metrics m
JOIN rfm_tiers USING (profile_id)
JOIN macro_segments USING (profile_id)
JOIN lifetime_values USING (profile_id)
JOIN customer_personas p USING (profile_id)
JOIN tier_bounds b USING (profile_id)
