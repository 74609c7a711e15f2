WITH aged AS (
    SELECT profile_id, weight, count(*) OVER (PARTITION BY profile_id, event_name) AS remaining, age + 14 AS days,
        CASE WHEN days <= 3 THEN 1.5 WHEN days <= 14 THEN 1.2 WHEN days <= 30 THEN 1.0 ELSE 0.7 END AS by_later_age,
        CASE WHEN remaining = 1 THEN 1.0 WHEN remaining <= 3 THEN 1.2 WHEN remaining <= 7 THEN 1.4
            WHEN remaining <= 15 THEN 1.6 ELSE 1.7 END AS by_remaining
    FROM event_factors WHERE age + 14 <= 90
), later AS (
    SELECT profile_id, sum(weight * by_later_age * by_remaining) AS total FROM aged GROUP BY profile_id
), today AS (
    SELECT profile_id, min(sum(score)) OVER () AS lowest, nullif(max(sum(score)) OVER () - lowest, 0) AS width
    FROM event_factors GROUP BY profile_id
), levels AS (
    SELECT profile_id, ces_score, engagement_level, (total - lowest) * 100 AS above,
        CASE WHEN total IS NULL THEN 'Not Active'
            WHEN above >= 81 * width THEN 'Very High' WHEN above >= 61 * width THEN 'High'
            WHEN above >= 41 * width THEN 'Medium' WHEN above >= 21 * width THEN 'Low' ELSE 'Very Low'
        END AS later_level
    FROM engagement_scores JOIN today USING (profile_id) LEFT JOIN later USING (profile_id)
)
SELECT levels.* EXCLUDE (above)
FROM levels
JOIN level_ranges present ON present.level = engagement_level
JOIN level_ranges future ON future.level = later_level
WHERE future.ces_max < present.ces_max
