SELECT id, profile_id, order_time AS processed_at, coalesce(order_price, 0)::DECIMAL(38, 9) AS price
FROM parsed_orders
