SELECT m.*, CASE WHEN last_load >= '2025-06-16' THEN 3 WHEN last_load >= '2025-06-01' THEN 2 ELSE 1 END AS last_batch
FROM rfm_metrics m
JOIN (SELECT profile_id, max(loaded_at) AS last_load FROM shop_orders GROUP BY profile_id) USING (profile_id)
