SELECT name_of_segment, count(*) AS customers, count(*) FILTER (engagement_level <> 'Not Active') AS active_customers,
    sum(revenue)::DOUBLE AS total_revenue, sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS revenue_share,
    sum(predicted_cltv::DECIMAL(38, 2))::DOUBLE AS predicted_cltv, avg(ces_score) AS mean_ces_score
FROM customer_segments JOIN customer_totals USING (profile_id)
GROUP BY name_of_segment
