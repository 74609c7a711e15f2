SELECT DISTINCT id, profile_id, type, created_at FROM profile_activities
