SELECT profile_id, event_date, event_name, weight::DOUBLE AS base_weight
FROM member_events
WHERE event_date >= DATE '2025-04-01'
