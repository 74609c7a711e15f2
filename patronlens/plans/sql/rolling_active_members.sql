SELECT as_of, count(DISTINCT profile_id) FILTER (event_date = as_of) AS active_today,
    count(DISTINCT profile_id) AS active_in_window, count(profile_id) AS events_in_window
FROM (SELECT range::DATE AS as_of FROM range(DATE '2025-03-01', DATE '2025-07-01', INTERVAL 1 DAY))
LEFT JOIN member_events ON event_date BETWEEN as_of - 90 AND as_of
GROUP BY as_of
