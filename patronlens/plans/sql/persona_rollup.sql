SELECT (3 - grouping(s.tenant_id) - grouping(s.macro_segment) - grouping(s.persona_overlay))::INT AS depth,
    coalesce(s.tenant_id, 'ALL') AS tenant_id, coalesce(s.macro_segment, 'ALL') AS macro_segment,
    coalesce(s.persona_overlay, 'ALL') AS persona_overlay,
    count(*) AS customers, sum(c.revenue)::DOUBLE AS total_revenue, avg(ces_score) AS mean_ces_score
FROM tenant_segments s JOIN tenant_customers c USING (tenant_id, profile_id)
GROUP BY ROLLUP (s.tenant_id, s.macro_segment, s.persona_overlay)
HAVING count(*) > 0
