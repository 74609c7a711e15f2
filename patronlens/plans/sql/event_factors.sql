-- The events of the current window with both multipliers and their score, all as exact decimals.
SELECT tenant_id, profile_id, event_date, event_name, weight, DATE '2025-06-30' - event_date AS age,
    count(*) OVER (PARTITION BY profile_id, event_name) AS repeats,
    CASE WHEN age <= 3 THEN 1.5 WHEN age <= 14 THEN 1.2 WHEN age <= 30 THEN 1.0 ELSE 0.7 END AS by_age,
    CASE WHEN repeats = 1 THEN 1.0 WHEN repeats <= 3 THEN 1.2 WHEN repeats <= 7 THEN 1.4
        WHEN repeats <= 15 THEN 1.6 ELSE 1.7 END AS by_repeats,
    weight * by_age * by_repeats AS score
FROM member_events
WHERE event_date >= DATE '2025-04-01'
