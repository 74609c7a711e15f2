WITH counted AS (
    SELECT profile_id, created_at, count(*) OVER (PARTITION BY profile_id) AS activity_rows,
        count(*) OVER (
            PARTITION BY profile_id ORDER BY epoch_us(created_at) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
        ) AS in_hour
    FROM profile_activities WHERE profile_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT profile_id, activity_rows, in_hour AS peak_hour_rows, created_at AS peak_at,
    profile_id IN (SELECT id FROM member_profiles WHERE tenant_admin IS NOT TRUE) AS is_scored
FROM counted
QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY in_hour DESC, created_at) = 1
