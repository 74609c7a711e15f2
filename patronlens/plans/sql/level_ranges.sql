-- The range of scores that is shown for each engagement level.
SELECT level, ces_min::BIGINT AS ces_min, ces_max::BIGINT AS ces_max
FROM (
    VALUES ('Very High', 81, 100), ('High', 61, 80), ('Medium', 41, 60), ('Low', 21, 40), ('Very Low', 1, 20),
        ('Not Active', 0, 0)
) ranges(level, ces_min, ces_max)
