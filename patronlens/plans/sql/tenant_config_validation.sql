WITH parsed AS (
    SELECT tenant_id, try_cast(payload AS JSON) AS given, ['BIGINT', 'UBIGINT'] AS integers,
        integers || ['DOUBLE'] AS numbers, numbers || ['NULL'] AS optional_numbers
    FROM tenant_configs
), checked AS (
    SELECT tenant_id,
        CASE WHEN json_type(given) IS DISTINCT FROM 'OBJECT' THEN 'payload'
            WHEN (json_type(given, 'expected_cycle_days') IN integers) IS NOT TRUE THEN 'expected_cycle_days'
            WHEN (json_type(given, 'top_percentile') IN numbers
                AND try_cast(given -> 'top_percentile' AS DOUBLE) BETWEEN 0 AND 1) IS NOT TRUE
                THEN 'top_percentile'
            WHEN (json_type(given, 'bottom_percentile') IN numbers
                AND try_cast(given -> 'bottom_percentile' AS DOUBLE) BETWEEN 0 AND 1) IS NOT TRUE
                THEN 'bottom_percentile'
            WHEN (json_type(given, 'vip_purchase_min') IN integers) IS NOT TRUE THEN 'vip_purchase_min'
            WHEN json_type(given, 'expected_lifespan_years') NOT IN optional_numbers THEN 'expected_lifespan_years'
            WHEN json_type(given, 'revenue_high_override') NOT IN optional_numbers THEN 'revenue_high_override'
            WHEN json_type(given, 'revenue_low_override') NOT IN optional_numbers THEN 'revenue_low_override'
            WHEN json_type(given, 'engagement_weights') NOT IN ('OBJECT', 'NULL')
                OR NOT list_has_all(numbers, json_type(given, '$.engagement_weights.*')) THEN 'engagement_weights'
        END AS error,
        if(error IS NULL, given, NULL) AS valid
    FROM parsed
)
SELECT tenant_id, error,
    (valid ->> 'expected_cycle_days')::BIGINT AS expected_cycle_days,
    (valid ->> 'top_percentile')::DOUBLE AS top_percentile,
    (valid ->> 'bottom_percentile')::DOUBLE AS bottom_percentile,
    (valid ->> 'vip_purchase_min')::BIGINT AS vip_purchase_min,
    if(error IS NULL, coalesce((valid ->> 'expected_lifespan_years')::DOUBLE, 3), NULL) AS expected_lifespan_years,
    (valid ->> 'revenue_high_override')::DOUBLE AS revenue_high_override,
    (valid ->> 'revenue_low_override')::DOUBLE AS revenue_low_override
FROM checked
