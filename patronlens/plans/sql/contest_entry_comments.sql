WITH entries AS (SELECT id AS entry_id, count(*) AS entry_rows FROM contest_entries GROUP BY id),
comments AS (
    SELECT * FROM member_comments
    WHERE created_at >= '2025-04-01' AND profile_id IN (SELECT id FROM member_profiles WHERE tenant_admin IS NOT TRUE)
)
SELECT entry_id, entry_rows, count(profile_id) AS comment_rows, count(DISTINCT profile_id) AS commenters,
    count(*) FILTER (external_type = 'POST') AS also_post_rows, entry_rows * comment_rows AS credited_events
FROM entries LEFT JOIN comments ON external_id = entry_id
GROUP BY entry_id, entry_rows
