WITH stored AS (
    SELECT * FROM stored_segments
    QUALIFY row_number() OVER (
        PARTITION BY profile_id ORDER BY last_purchase_date DESC, macro_segment, audience_type
    ) = 1
)
SELECT m.profile_id, if(s.profile_id IS NULL, 'insert', 'update') AS change_type,
    s.macro_segment AS old_macro_segment, m.macro_segment AS new_macro_segment,
    s.audience_type AS old_audience_type, a.audience_type AS new_audience_type
FROM macro_segments m JOIN audience_types a USING (profile_id) LEFT JOIN stored s ON s.profile_id = m.profile_id
WHERE (s.macro_segment = m.macro_segment AND s.audience_type = a.audience_type) IS NOT TRUE
