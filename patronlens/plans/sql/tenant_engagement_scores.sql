WITH sums AS (
    SELECT tenant_id, profile_id, sum(w.weight::DECIMAL(24, 12) * by_age * by_repeats)::DECIMAL(30, 14) AS total,
        (total - min(total) OVER peers) * 100 AS above,
        nullif(max(total) OVER peers - min(total) OVER peers, 0) AS width
    FROM event_factors JOIN tenant_event_weights w USING (tenant_id, event_name)
    GROUP BY tenant_id, profile_id
    WINDOW peers AS (PARTITION BY tenant_id)
)
SELECT tenant_id, profile_id, total::DOUBLE AS raw_score, round(round(above / width, 9))::BIGINT AS ces_score,
    CASE WHEN above >= 81 * width THEN 'Very High' WHEN above >= 61 * width THEN 'High'
        WHEN above >= 41 * width THEN 'Medium' WHEN above >= 21 * width THEN 'Low' ELSE 'Very Low'
    END AS engagement_level
FROM sums
