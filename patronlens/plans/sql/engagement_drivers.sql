WITH members AS (
    SELECT profile_id, count(DISTINCT event_name) AS event_kinds, count(DISTINCT event_date) AS active_days,
        max(event_date) AS last_event_date, sum(score) AS total
    FROM event_factors GROUP BY profile_id
), best AS (
    SELECT profile_id, event_name, sum(score) AS part FROM event_factors GROUP BY profile_id, event_name
    QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY part DESC, event_name) = 1
)
SELECT profile_id, event_kinds, active_days, last_event_date, event_name AS top_event_name,
    part::DOUBLE AS top_score, (part * 100) / (total * 100) AS top_share
FROM members JOIN best USING (profile_id)
