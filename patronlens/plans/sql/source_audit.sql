WITH all_rows AS (
    SELECT source_table, id, profile_id, created_at, loaded_at FROM named_actions
    UNION ALL SELECT 'contest_entries', id, profile_id, created_at, loaded_at FROM contest_entries
    UNION ALL SELECT 'shop_orders', id, profile_id, order_time, loaded_at FROM parsed_orders
), names AS (
    SELECT unnest(['shop_orders', 'member_likes', 'member_comments', 'push_outs', 'profile_activities',
        'member_posts', 'post_assets', 'wallet_transactions', 'contest_entries']) AS source_table
)
SELECT source_table, count(loaded_at) AS row_count, count(id) - count(DISTINCT id) AS repeated_id_rows,
    row_count - count(profile_id) AS null_profile_rows,
    count(profile_id) FILTER (profile_id NOT IN (SELECT id FROM member_profiles)) AS orphan_rows,
    row_count - count(created_at) AS undated_rows,
    count(*) FILTER (created_at::DATE > '2025-06-30') AS future_rows,
    count(*) FILTER (loaded_at > created_at + INTERVAL 24 HOUR) AS late_rows
FROM names LEFT JOIN all_rows USING (source_table)
GROUP BY source_table
