SELECT c.tenant_id,
    row_number() OVER (PARTITION BY c.tenant_id ORDER BY predicted_cltv DESC, profile_id)::INT AS target_rank,
    profile_id, email, macro_segment, recency_days, predicted_cltv
FROM tenant_customers c JOIN member_profiles p ON p.id = profile_id
WHERE audience_type = 'Inactive' AND predicted_cltv > 0 AND tenant_admin IS NOT TRUE AND contains(email, '@')
QUALIFY target_rank <= 100
