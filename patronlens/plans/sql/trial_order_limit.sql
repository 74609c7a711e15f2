WITH trial AS (SELECT * FROM orders_typed ORDER BY id, profile_id, processed_at, price LIMIT 1000)
SELECT profile_id, min(processed_at) AS first_purchase_date, max(processed_at) AS last_purchase_date,
    count(id) AS frequency, sum(price)::VARCHAR::DOUBLE AS total_revenue,
    coalesce(date_sub('day', max(processed_at), (SELECT max(processed_at) FROM trial)), 0) AS recency_days,
    date_sub('day', min(processed_at), (SELECT max(processed_at) FROM trial)) AS lifespan
FROM trial
WHERE profile_id IS NOT NULL
GROUP BY profile_id
