SELECT m.*, audience_type FROM rfm_metrics m JOIN audience_types USING (profile_id)
