WITH order_days AS (
    SELECT DISTINCT tenant_id, profile_id, order_time::DATE AS day, max(day) OVER (PARTITION BY tenant_id) AS clock
    FROM parsed_orders WHERE order_time IS NOT NULL
), waits AS (
    SELECT tenant_id, lead(day) OVER own AS second_day, (coalesce(second_day, clock) - day)::INT AS days
    FROM order_days WHERE profile_id IS NOT NULL
    WINDOW own AS (PARTITION BY tenant_id, profile_id ORDER BY day)
    QUALIFY row_number() OVER own = 1
), steps AS (
    SELECT tenant_id, days, (sum(count(*)) OVER (PARTITION BY tenant_id ORDER BY days DESC))::BIGINT AS at_risk,
        count(second_day) AS returned
    FROM waits GROUP BY tenant_id, days
)
SELECT *, 1 - product(1 - returned / at_risk) OVER (PARTITION BY tenant_id ORDER BY days) AS repeat_share
FROM steps WHERE returned > 0
