-- Engagement scores of the whole community in each of the ways that a job asks for them.
WITH events AS (
    SELECT 'daily' AS run, DATE '2025-06-30' AS as_of, * FROM member_events
    UNION ALL
    SELECT 'last week', DATE '2025-06-23', * FROM member_events WHERE coalesce(loaded_at < '2025-06-24', TRUE)
    UNION ALL
    SELECT * FROM (
        SELECT 'month end', unnest(['2025-03-31', '2025-04-30', '2025-05-31', '2025-06-30'])::DATE AS as_of, *
        FROM member_events
    ) WHERE event_date <= as_of
    UNION ALL
    SELECT 'no_email', DATE '2025-06-30', * REPLACE (if(event_name = 'Email click', 0, weight) AS weight)
    FROM member_events
    UNION ALL
    SELECT 'social', DATE '2025-06-30', * REPLACE (
        CASE event_name WHEN 'Like' THEN 3 WHEN 'Comment' THEN 10 WHEN 'Share' THEN 12 ELSE weight END AS weight
    ) FROM member_events
    UNION ALL
    SELECT 'commerce', DATE '2025-06-30', * REPLACE (if(event_name ~ '(Redeem|Purchase).*', 20, weight) AS weight)
    FROM member_events
), factors AS (
    SELECT *, count(*) OVER (PARTITION BY run, as_of, profile_id, event_name) AS repeats, as_of - event_date AS age,
        CASE WHEN age <= 3 THEN 1.5 WHEN age <= 14 THEN 1.2 WHEN age <= 30 THEN 1.0 ELSE 0.7 END AS by_age,
        CASE WHEN repeats = 1 THEN 1.0 WHEN repeats <= 3 THEN 1.2 WHEN repeats <= 7 THEN 1.4
            WHEN repeats <= 15 THEN 1.6 ELSE 1.7 END AS by_repeats
    FROM events
    WHERE event_date >= as_of - 90
), sums AS (
    SELECT run, as_of, profile_id, sum(weight * by_age * by_repeats) AS total,
        (total - min(total) OVER peers) * 100 AS above,
        nullif(max(total) OVER peers - min(total) OVER peers, 0) AS width
    FROM factors
    GROUP BY run, as_of, profile_id
    WINDOW peers AS (PARTITION BY run, as_of)
)
SELECT run, as_of, profile_id, total::DOUBLE AS raw_score, round(round(above / width, 9))::BIGINT AS ces_score,
    CASE WHEN above >= 81 * width THEN 'Very High' WHEN above >= 61 * width THEN 'High'
        WHEN above >= 41 * width THEN 'Medium' WHEN above >= 21 * width THEN 'Low' ELSE 'Very Low'
    END AS engagement_level
FROM sums
