WITH gaps AS (
    SELECT tenant_id, profile_id,
        lag(order_time) OVER (PARTITION BY tenant_id, profile_id ORDER BY order_time) AS previous,
        date_sub('microsecond', previous, order_time) AS gap
    FROM (SELECT DISTINCT tenant_id, profile_id, order_time FROM parsed_orders WHERE profile_id IS NOT NULL)
), habits AS (
    SELECT tenant_id, count(*) AS n, median(gap) AS habit FROM gaps WHERE gap IS NOT NULL GROUP BY tenant_id, profile_id
)
SELECT tenant_id, sum(n)::BIGINT AS gaps, count(*) AS repeat_customers, median(habit) / 86400e6 AS median_gap_days,
    expected_cycle_days AS configured_cycle_days
FROM habits LEFT JOIN tenant_config_validation USING (tenant_id)
GROUP BY tenant_id, expected_cycle_days
