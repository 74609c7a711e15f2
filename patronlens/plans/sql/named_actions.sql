-- Every row of the seven action tables, with the event that its code stands for, if any.
WITH actions AS (
    SELECT *, 'member_likes' AS source_table,
        CASE external_type WHEN 'POST' THEN 'Like' WHEN 'CONTEST' THEN 'Contest Like' END AS event_name
    FROM member_likes
    UNION ALL BY NAME
    SELECT *, 'member_comments' AS source_table, if(external_type = 'POST', 'Comment', NULL) AS event_name,
        external_id AS entry_id
    FROM member_comments
    UNION ALL BY NAME
    SELECT *, 'push_outs' AS source_table, if(external_type = 'POST', 'Share', NULL) AS event_name FROM push_outs
    UNION ALL BY NAME
    SELECT *, 'post_assets' AS source_table, 'Creator post' AS event_name FROM post_assets
    UNION ALL BY NAME
    SELECT *, 'wallet_transactions' AS source_table, if(state = 'SUCCESS', 'Redeem loyalty points', NULL) AS event_name
    FROM wallet_transactions
    UNION ALL BY NAME
    SELECT *, 'member_posts' AS source_table,
        CASE post_type WHEN 'POLL' THEN 'Poll' WHEN 'SURVEY' THEN 'Survey' WHEN 'QUIZ' THEN 'Quiz'
            WHEN 'CONTEST' THEN 'Contest participation' WHEN 'POST' THEN 'UGC' END AS event_name
    FROM member_posts
    UNION ALL BY NAME
    SELECT *, 'profile_activities' AS source_table,
        CASE type WHEN 'MESSAGE_CLICKED' THEN 'Email click' WHEN 'MESSAGE_READ' THEN 'Email click'
            WHEN 'SCRATCH_CARD_OPENED' THEN 'Scratch a card' WHEN 'VOUCHER_PURCHASED' THEN 'Redeem discount'
            WHEN 'SHOPIFY_DISCOUNT_PURCHASED' THEN 'Purchase from recommendation' END AS event_name
    FROM profile_activities
)
SELECT source_table, id, profile_id, created_at, loaded_at, event_name, entry_id FROM actions
