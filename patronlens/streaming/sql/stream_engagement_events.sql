SELECT source_table, source_id, profile_id, event_date, event_name, weight::DOUBLE AS base_weight
FROM member_events
WHERE source_table IS NOT NULL
