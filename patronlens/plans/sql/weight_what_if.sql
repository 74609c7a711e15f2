SELECT run AS scenario, usual.engagement_level AS from_level, changed.engagement_level AS to_level, count(*) AS members
FROM engagement_scores usual JOIN scoring_runs changed USING (profile_id)
WHERE run IN ('no_email', 'social', 'commerce')
GROUP BY ALL
