WITH RECURSIVE links AS (
    SELECT id, referred_profile_id AS referrer
    FROM member_profiles JOIN referral_roots ON profile_id = id WHERE depth > 0
), lines AS (
    SELECT id AS descendant, referrer AS ancestor, 1 AS distance FROM links
    UNION ALL
    SELECT descendant, referrer, distance + 1 FROM lines JOIN links ON id = ancestor
)
SELECT ancestor AS profile_id, count(*) FILTER (distance = 1) AS direct_referrals, count(*) AS descendants,
    max(distance) AS max_depth, count(revenue) AS network_customers,
    coalesce(sum(revenue), 0)::DOUBLE AS network_revenue
FROM lines LEFT JOIN customer_totals t ON t.profile_id = descendant
GROUP BY ancestor
