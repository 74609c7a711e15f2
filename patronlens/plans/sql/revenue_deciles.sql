WITH placed AS (
    SELECT revenue, 1 + 10 * (row_number() OVER (ORDER BY revenue DESC, profile_id) - 1) // count(*) OVER () AS tenth
    FROM customer_totals
)
SELECT tenth::INT AS decile, count(*) AS customers, min(revenue)::DOUBLE AS min_revenue,
    max(revenue)::DOUBLE AS max_revenue, sum(revenue)::DOUBLE AS total_revenue,
    sum(sum(revenue)) OVER (ORDER BY tenth) / nullif(sum(sum(revenue)) OVER (), 0) AS cumulative_share
FROM placed
GROUP BY tenth
