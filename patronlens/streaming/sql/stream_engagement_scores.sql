SELECT profile_id, raw_score, ces_score, engagement_level FROM scoring_runs WHERE run = 'daily'
