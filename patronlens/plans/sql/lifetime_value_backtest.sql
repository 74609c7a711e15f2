WITH spent AS (
    SELECT profile_id, sum(price) AS actual FROM orders_typed
    WHERE processed_at::DATE BETWEEN '2025-01-01' AND '2025-06-30' GROUP BY profile_id
)
SELECT macro_segment, audience_type, count(*) AS customers, sum(predicted_cltv * 181 / 1095) AS forecast_revenue,
    sum(coalesce(actual, 0))::DOUBLE AS actual_revenue,
    avg(abs(predicted_cltv * 181 / 1095 - coalesce(actual, 0))) AS mean_absolute_error
FROM segment_backfill LEFT JOIN spent USING (profile_id)
WHERE as_of = '2024-12-31' AND predicted_cltv IS NOT NULL
GROUP BY macro_segment, audience_type
