WITH given AS (
    SELECT tenant_id, weight_key, event_name, weight,
        try_cast(try_cast(payload AS JSON) -> 'engagement_weights' ->> weight_key AS DOUBLE) AS own
    FROM tenant_configs JOIN tenant_config_validation USING (tenant_id) JOIN default_weights ON error IS NULL
)
SELECT tenant_id, weight_key, event_name, coalesce(own, weight) AS weight, own IS NULL AS is_default FROM given
