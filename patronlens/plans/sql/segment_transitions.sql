SELECT later.as_of, coalesce(earlier.macro_segment, 'None') AS from_segment, later.macro_segment AS to_segment,
    count(*) AS customers, sum(later.revenue)::DOUBLE AS total_revenue
FROM month_end_customers later
LEFT JOIN month_end_customers earlier
    ON earlier.profile_id = later.profile_id AND last_day(earlier.as_of + 1) = later.as_of
WHERE later.as_of > DATE '2024-07-31'
GROUP BY ALL
