SELECT profile_id, tenant_id, ces_score, engagement_level
FROM engagement_scores ANTI JOIN shop_orders USING (profile_id) JOIN member_profiles m ON m.id = profile_id
