SELECT event_name, count(*) AS event_count, count(DISTINCT profile_id) AS members,
    count(DISTINCT profile_id) FILTER (profile_id IN (SELECT profile_id FROM shop_orders)) AS customers,
    sum(score)::DOUBLE AS total_score, sum(score) / sum(sum(score)) OVER () AS score_share
FROM event_factors
GROUP BY event_name
