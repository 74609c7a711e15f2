WITH lined_up AS (
    SELECT profile_id, macro_segment, audience_type, total_revenue,
        row_number() OVER (ORDER BY macro_segment, audience_type, total_revenue, profile_id) - 1 AS place
    FROM rfm_metrics JOIN macro_segments USING (profile_id) JOIN audience_types USING (profile_id)
)
SELECT * EXCLUDE (place), place // 10 AS block,
    place % 10 = ('0x' || left(md5('default/' || block), 12))::BIGINT % 10 AS is_control
FROM lined_up
