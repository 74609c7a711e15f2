WITH RECURSIVE tree AS (
    SELECT m.id AS profile_id, m.id AS root_id, 0 AS depth
    FROM member_profiles m ANTI JOIN member_profiles referrer ON referrer.id = m.referred_profile_id
    UNION ALL
    SELECT id, root_id, depth + 1 FROM member_profiles JOIN tree ON profile_id = referred_profile_id
)
SELECT id AS profile_id, root_id, depth FROM member_profiles LEFT JOIN tree ON tree.profile_id = id
