WITH factors AS (
    SELECT as_of, tenant_id, profile_id, event_name, as_of - event_date AS age,
        count(*) OVER (PARTITION BY as_of, profile_id, event_name) AS repeats,
        CASE WHEN age <= 3 THEN 1.5 WHEN age <= 14 THEN 1.2 WHEN age <= 30 THEN 1.0 ELSE 0.7 END AS by_age,
        CASE WHEN repeats = 1 THEN 1.0 WHEN repeats <= 3 THEN 1.2 WHEN repeats <= 7 THEN 1.4
            WHEN repeats <= 15 THEN 1.6 ELSE 1.7 END AS by_repeats
    FROM (SELECT unnest(['2025-03-31', '2025-04-30', '2025-05-31', '2025-06-30'])::DATE AS as_of, * FROM member_events)
    WHERE event_date BETWEEN as_of - 90 AND as_of
), sums AS (
    SELECT as_of, tenant_id, profile_id,
        sum(weight::DECIMAL(24, 12) * by_age * by_repeats)::DECIMAL(30, 14) AS total,
        (total - min(total) OVER peers) * 100 AS above,
        nullif(max(total) OVER peers - min(total) OVER peers, 0) AS width
    FROM factors JOIN tenant_event_weights USING (tenant_id, event_name)
    GROUP BY as_of, tenant_id, profile_id
    WINDOW peers AS (PARTITION BY as_of, tenant_id)
)
SELECT as_of, tenant_id, profile_id, total::DOUBLE AS raw_score, round(round(above / width, 9))::BIGINT AS ces_score,
    CASE WHEN above >= 81 * width THEN 'Very High' WHEN above >= 61 * width THEN 'High'
        WHEN above >= 41 * width THEN 'Medium' WHEN above >= 21 * width THEN 'Low' ELSE 'Very Low'
    END AS engagement_level
FROM sums
