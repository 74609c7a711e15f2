SELECT id, profile_id, order_time AS processed_at, coalesce(order_price, 0)::DECIMAL(38, 9) AS price, loaded_at,
    count(*) OVER (PARTITION BY id) AS versions
FROM parsed_orders
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, price, profile_id, order_time) = 1
