-- The detour through text gives the double that is nearest to the decimal.
SELECT profile_id, first_purchase_date, last_purchase_date, frequency, revenue::VARCHAR::DOUBLE AS total_revenue,
    coalesce(date_sub('day', last_purchase_date, (SELECT max(processed_at) FROM orders_typed)), 0) AS recency_days,
    date_sub('day', first_purchase_date, (SELECT max(processed_at) FROM orders_typed)) AS lifespan
FROM customer_totals
