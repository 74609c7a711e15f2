SELECT * FROM stored_segments ANTI JOIN rfm_metrics USING (profile_id)
UNION ALL BY NAME
SELECT profile_id, last_purchase_date, frequency, total_revenue, recency_days AS recency FROM rfm_metrics
