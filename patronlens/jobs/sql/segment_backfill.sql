SELECT * EXCLUDE (revenue) FROM month_end_customers
