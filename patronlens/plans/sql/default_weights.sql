-- Each event kind's setting key, name and default weight.
SELECT * FROM (VALUES
    ('like', 'Like', 1),
    ('comment', 'Comment', 5),
    ('share', 'Share', 6),
    ('profile_completion', 'Complete profile', 4),
    ('contest_like', 'Contest Like', 4),
    ('contest_comment', 'Contest Comments', 5),
    ('email_click', 'Email click', 4),
    ('scratch_card', 'Scratch a card', 5),
    ('creator_post', 'Creator post', 6),
    ('poll', 'Poll', 6),
    ('survey', 'Survey', 7),
    ('quiz', 'Quiz', 7),
    ('contest_participation', 'Contest participation', 7),
    ('refer_a_friend', 'Refer a friend', 9),
    ('redeem_discount', 'Redeem discount', 9),
    ('purchase_recommendation', 'Purchase from recommendation', 10),
    ('ugc', 'UGC', 9),
    ('redeem_loyalty', 'Redeem loyalty points', 8)
) AS kinds(weight_key, event_name, weight)
