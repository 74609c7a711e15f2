SELECT source_id AS comment_id, entry_id, profile_id, event_date
FROM member_events
WHERE event_name = 'Contest Comments' AND event_date >= DATE '2025-04-01'
