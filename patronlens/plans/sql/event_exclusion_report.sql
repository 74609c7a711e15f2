SELECT source_table,
    CASE WHEN event_name IS NULL AND NOT EXISTS (SELECT 1 FROM contest_entries e WHERE e.id = entry_id) THEN 'no_rule'
        WHEN m.id IS NULL THEN 'no_profile'
        WHEN tenant_admin THEN 'admin'
        WHEN a.created_at IS NULL THEN 'undated'
        WHEN a.created_at < '2025-04-01' THEN 'too_old'
        ELSE 'counted' END AS outcome,
    count(*) AS row_count
FROM named_actions a LEFT JOIN member_profiles m ON m.id = profile_id
GROUP BY ALL
