SELECT tenant_id, profile_id, audience_type, expected_cycle_days + 1 - recency_days AS days_left,
    predicted_cltv / 2 AS value_at_stake
FROM tenant_customers
WHERE days_left BETWEEN 1 AND 7 AND last_purchase_date IS NOT NULL
