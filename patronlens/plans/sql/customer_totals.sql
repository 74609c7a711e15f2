-- Each customer's order figures, with the revenue still exact.
SELECT profile_id, min(processed_at) AS first_purchase_date, max(processed_at) AS last_purchase_date,
    count(id) AS frequency, sum(price) AS revenue
FROM orders_typed
WHERE profile_id IS NOT NULL
GROUP BY profile_id
