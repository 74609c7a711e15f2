-- Raw orders with their time and price parsed; null where the text is unreadable.
SELECT * EXCLUDE (time_text, price_text),
    CASE WHEN regexp_full_match(
        time_text,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
    ) AND NOT starts_with(time_text, '0000') THEN
        try_cast(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - coalesce(try_cast(ltrim(regexp_extract(time_text, '[+-]\d\d:\d\d$'), '+') AS INTERVAL), INTERVAL 0 DAY)
    END AS order_time,
    CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND abs(try_cast(price_text AS DOUBLE)) < 1e15 THEN try_cast(price_text AS DECIMAL(38, 9))
    END AS order_price
FROM (SELECT *, trim(processed_at, ' ') AS time_text, trim(current_total_price, ' ') AS price_text FROM shop_orders)
