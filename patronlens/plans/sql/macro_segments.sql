SELECT profile_id,
    CASE WHEN m_tier = 'High' AND frequency >= 5 THEN 'VIP' WHEN 'Low' IN (m_tier, r_tier) THEN 'At Risk' ELSE 'Loyal'
    END AS macro_segment,
    if(frequency >= 5, '5+', frequency::VARCHAR) AS purchase_tier,
    format('{}_{}_Purchase {}', macro_segment, audience_type, purchase_tier) AS name_of_segment
FROM audience_types JOIN rfm_tiers USING (profile_id)
