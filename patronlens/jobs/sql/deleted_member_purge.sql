WITH all_rows AS (
    SELECT 'shop_orders' AS source_table, profile_id FROM shop_orders
    UNION ALL SELECT 'contest_entries', profile_id FROM contest_entries
    UNION ALL SELECT 'member_likes', profile_id FROM member_likes
    UNION ALL SELECT 'member_comments', profile_id FROM member_comments
    UNION ALL SELECT 'push_outs', profile_id FROM push_outs
    UNION ALL SELECT 'profile_activities', profile_id FROM profile_activities
    UNION ALL SELECT 'member_posts', profile_id FROM member_posts
    UNION ALL SELECT 'post_assets', profile_id FROM post_assets
    UNION ALL SELECT 'wallet_transactions', profile_id FROM wallet_transactions
    UNION ALL SELECT 'stored_segments', profile_id FROM stored_segments
), judged AS (
    SELECT source_table, profile_id, profile_id IS NOT NULL AND id IS NULL AS is_deleted,
        NOT is_deleted OR source_table IN ('shop_orders', 'contest_entries') AS stays
    FROM all_rows LEFT JOIN member_profiles ON id = profile_id
), names AS (
    SELECT unnest([
        'shop_orders', 'contest_entries', 'member_likes', 'member_comments', 'push_outs', 'profile_activities',
        'member_posts', 'post_assets', 'wallet_transactions', 'stored_segments'
    ]) AS source_table
)
SELECT source_table,
    count(DISTINCT profile_id) FILTER (is_deleted) AS deleted_members,
    count(*) FILTER (is_deleted) AS purged_rows,
    count(*) FILTER (stays) AS rows_after,
    count(*) FILTER (stays AND (is_deleted OR profile_id IS NULL)) AS null_profile_rows
FROM names LEFT JOIN judged USING (source_table)
GROUP BY source_table
