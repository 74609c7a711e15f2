SELECT profile_id, macro_segment, audience_type, m.frequency, aov,
    greatest(high_value - total_revenue, 0) AS revenue_short
FROM rfm_metrics m
JOIN audience_types USING (profile_id)
JOIN macro_segments USING (profile_id)
JOIN lifetime_values USING (profile_id)
JOIN rfm_thresholds ON metric = 'total_revenue'
WHERE macro_segment <> 'VIP' AND m.frequency >= 4 AND aov >= revenue_short
