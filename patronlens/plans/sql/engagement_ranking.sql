SELECT profile_id, ces_score, rank() OVER (ORDER BY ces_score DESC) AS score_rank,
    row_number() OVER (ORDER BY ces_score DESC, profile_id) AS list_position
FROM engagement_scores
