SELECT profile_id, earlier.ces_score AS previous_score,
    coalesce(earlier.engagement_level, 'Not Active') AS previous_level,
    later.ces_score, coalesce(later.engagement_level, 'Not Active') AS engagement_level
FROM (SELECT * FROM scoring_runs WHERE run = 'last week') earlier FULL JOIN engagement_scores later USING (profile_id)
