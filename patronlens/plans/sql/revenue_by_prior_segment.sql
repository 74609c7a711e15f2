SELECT date_trunc('month', processed_at)::DATE AS order_month,
    if(o.profile_id IS NULL, 'Guest', coalesce(macro_segment, 'None')) AS prior_segment,
    count(*) AS order_rows, count(DISTINCT o.profile_id) AS buyers, sum(price)::DOUBLE AS revenue
FROM orders_typed o
ASOF LEFT JOIN segment_backfill s ON s.profile_id = o.profile_id AND processed_at::DATE > as_of
WHERE processed_at IS NOT NULL
GROUP BY ALL
