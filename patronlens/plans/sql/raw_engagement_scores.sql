WITH sums AS (
    SELECT profile_id, count(*) AS event_count, sum(score) AS total,
        min(total) OVER () AS lowest, max(total) OVER () AS highest
    FROM event_factors GROUP BY profile_id
)
SELECT profile_id, event_count, total::DOUBLE AS raw_score, lowest::DOUBLE AS min_score, highest::DOUBLE AS max_score,
    (total - lowest) / nullif(highest - lowest, 0) * 100 AS scaled_score
FROM sums
