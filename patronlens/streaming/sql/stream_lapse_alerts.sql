SELECT profile_id, processed_at AS last_order_at, processed_at + INTERVAL 31 DAY AS inactive_from,
    lead(processed_at) OVER (PARTITION BY profile_id ORDER BY processed_at) AS returned_at
FROM (SELECT DISTINCT profile_id, processed_at FROM orders_typed WHERE profile_id IS NOT NULL)
QUALIFY coalesce(returned_at, (SELECT max(processed_at) FROM orders_typed)) >= inactive_from
