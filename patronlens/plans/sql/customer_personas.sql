WITH labelled AS (
    SELECT profile_id, macro_segment, audience_type, coalesce(ces_score, 0) AS ces_score,
        coalesce(engagement_level, 'Not Active') AS engagement_level
    FROM macro_segments JOIN audience_types USING (profile_id) LEFT JOIN engagement_scores USING (profile_id)
)
SELECT *, coalesce(
    CASE WHEN engagement_level NOT IN ('High', 'Very High') THEN
        CASE WHEN macro_segment = 'VIP' THEN 'High Value | Silent'
            WHEN macro_segment = 'At Risk' AND audience_type = 'Inactive' THEN 'Cold' END
    WHEN audience_type = 'Returning' THEN
        CASE macro_segment WHEN 'VIP' THEN 'Champions' WHEN 'Loyal' THEN 'Community Builders'
            ELSE 'Emotionally Engaged | Not Buying' END
    END,
    format('{} {} ({})', macro_segment, audience_type, engagement_level)
) AS persona_overlay
FROM labelled
