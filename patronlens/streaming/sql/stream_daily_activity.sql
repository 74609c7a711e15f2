SELECT tenant_id, event_date, event_name, count(*) AS event_count, count(DISTINCT profile_id) AS members
FROM member_events
WHERE source_table = 'profile_activities'
GROUP BY ALL
