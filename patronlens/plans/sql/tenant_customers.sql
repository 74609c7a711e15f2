-- Each valid tenant's customers, with the tenant's settings and all labels that follow from orders.
WITH totals AS (
    SELECT tenant_id, profile_id, min(order_time) AS first_purchase_date, max(order_time) AS last_purchase_date,
        count(id) AS frequency, sum(coalesce(order_price, 0)) AS revenue,
        max(max(order_time)) OVER (PARTITION BY tenant_id) AS clock
    FROM parsed_orders GROUP BY tenant_id, profile_id
), metrics AS (
    SELECT *, revenue::VARCHAR::DOUBLE AS total_revenue,
        coalesce(date_sub('day', last_purchase_date, clock), 0) AS recency_days,
        date_sub('day', first_purchase_date, clock) AS lifespan
    FROM totals JOIN tenant_config_validation USING (tenant_id)
    WHERE profile_id IS NOT NULL AND error IS NULL
), sorted AS (
    SELECT tenant_id, count(*) - 1 AS last_rank,
        [any_value(bottom_percentile), any_value(top_percentile)]::VARCHAR[]::DECIMAL(19, 18)[] AS levels,
        [list(frequency ORDER BY frequency), list(revenue ORDER BY revenue), list(recency_days ORDER BY recency_days)]
            ::DECIMAL(28, 9)[][] AS series
    FROM metrics GROUP BY tenant_id
), cutoffs AS (
    SELECT tenant_id, [
        [(v[floor(p)::INT + 1] + (v[ceil(p)::INT + 1] - v[floor(p)::INT + 1]) * (p - floor(p))::DECIMAL(10, 9))
            ::VARCHAR::DOUBLE FOR p IN [last_rank * q FOR q IN levels]]
        FOR v IN series
    ] AS cuts
    FROM sorted
), placed AS (
    SELECT *, cuts[1] AS f, cuts[2] AS m, cuts[3] AS r FROM metrics JOIN cutoffs USING (tenant_id)
)
SELECT *,
    CASE WHEN lifespan <= expected_cycle_days AND frequency = 1 THEN 'New'
        WHEN recency_days > expected_cycle_days THEN 'Inactive' ELSE 'Returning' END AS audience_type,
    CASE WHEN frequency >= f[2] THEN 'High' WHEN frequency <= f[1] THEN 'Low' ELSE 'Medium' END AS f_tier,
    CASE WHEN total_revenue >= coalesce(revenue_high_override, m[2]) THEN 'High'
        WHEN total_revenue <= coalesce(revenue_low_override, m[1]) THEN 'Low' ELSE 'Medium' END AS m_tier,
    CASE WHEN recency_days <= r[1] THEN 'High' WHEN recency_days >= r[2] THEN 'Low' ELSE 'Medium' END AS r_tier,
    CASE WHEN m_tier = 'High' AND frequency >= vip_purchase_min THEN 'VIP'
        WHEN 'Low' IN (m_tier, r_tier) THEN 'At Risk' ELSE 'Loyal' END AS macro_segment,
    if(frequency >= vip_purchase_min, vip_purchase_min || '+', frequency::VARCHAR) AS purchase_tier,
    total_revenue / nullif(frequency, 0) AS per_order,
    CASE WHEN recency_days > 2 * expected_cycle_days THEN 0.1 WHEN recency_days > expected_cycle_days THEN 0.5 ELSE 1
    END AS retained,
    round_even(
        per_order * (frequency / (if(lifespan < 1, 1, lifespan) / 365)) * expected_lifespan_years * retained * 100, 0
    ) / 100 AS predicted_cltv
FROM placed
