SELECT * RENAME (recency_days AS recency) FROM customer_segments
UNION ALL BY NAME
SELECT * FROM stored_segments ANTI JOIN customer_segments USING (profile_id)
