WITH orders AS MATERIALIZED (
    SELECT row_number() OVER () AS number, profile_id, processed_at::DATE AS day, price
    FROM orders_typed WHERE processed_at IS NOT NULL
), events AS (
    SELECT number, event_name, weight, day - event_date AS age,
        count(*) OVER (PARTITION BY number, event_name) AS repeats
    FROM orders JOIN member_events USING (profile_id)
    WHERE day - event_date BETWEEN 1 AND 91
), kinds AS (
    SELECT number, event_name, sum(
        weight * CASE WHEN age - 1 <= 3 THEN 1.5 WHEN age - 1 <= 14 THEN 1.2 WHEN age - 1 <= 30 THEN 1.0 ELSE 0.7 END
        * CASE WHEN repeats = 1 THEN 1.0 WHEN repeats <= 3 THEN 1.2 WHEN repeats <= 7 THEN 1.4
            WHEN repeats <= 15 THEN 1.6 ELSE 1.7 END
    ) AS score, score::DOUBLE / (sum(score) OVER (PARTITION BY number))::DOUBLE AS share
    FROM events GROUP BY number, event_name
)
SELECT date_trunc('month', day)::DATE AS order_month,
    coalesce(kinds.event_name, if(profile_id IS NULL, 'Guest', 'None')) AS event_name,
    count(*) AS touched_orders,
    sum(coalesce(share, 1)) AS attributed_orders,
    sum(coalesce(share, 1) * price::DOUBLE) AS attributed_revenue
FROM orders LEFT JOIN kinds USING (number)
GROUP BY 1, 2
