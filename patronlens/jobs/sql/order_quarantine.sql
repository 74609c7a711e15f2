SELECT id, profile_id, tenant_id, processed_at, current_total_price, concat_ws(
    ',', if(id IS NULL, 'no_id', NULL), if(profile_id IS NULL, 'no_profile', NULL),
    if(order_time IS NULL, 'bad_time', NULL), if(order_price IS NULL, 'bad_price', NULL)
) AS reasons
FROM parsed_orders
WHERE reasons <> ''
