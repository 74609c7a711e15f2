SELECT profile_id, ces_score, engagement_level FROM scoring_runs WHERE run = 'daily'
