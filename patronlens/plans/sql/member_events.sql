-- Every dated event of a member who is not staff, with the row that it came from.
WITH events AS (
    SELECT * FROM named_actions
    UNION ALL BY NAME
    SELECT a.* REPLACE ('Contest Comments' AS event_name) FROM named_actions a JOIN contest_entries e ON e.id = entry_id
    UNION ALL BY NAME
    SELECT id AS profile_id, created_at, 'Refer a friend' AS event_name
    FROM member_profiles WHERE referred_profile_id IS NOT NULL
    UNION ALL BY NAME
    SELECT id AS profile_id, last_updated_at AS created_at, 'Complete profile' AS event_name
    FROM member_profiles WHERE name || email || photo_asset_id IS NOT NULL
)
SELECT source_table, e.id AS source_id, entry_id, loaded_at, tenant_id, profile_id,
    e.created_at::DATE AS event_date, event_name, weight
FROM events e JOIN default_weights USING (event_name) JOIN member_profiles m ON m.id = profile_id
WHERE tenant_admin IS NOT TRUE AND e.created_at IS NOT NULL
