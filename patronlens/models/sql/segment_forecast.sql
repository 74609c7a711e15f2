WITH RECURSIVE moves AS (
    SELECT name_of_segment AS origin, lead(name_of_segment) OVER (PARTITION BY profile_id ORDER BY as_of) AS target
    FROM segment_backfill
), chances AS (
    SELECT origin, target, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS chance
    FROM moves WHERE target IS NOT NULL GROUP BY origin, target
    UNION ALL
    SELECT origin, origin, (count(target) = 0)::INT FROM moves GROUP BY origin
), months AS (
    SELECT 0 AS months_ahead, origin AS name_of_segment, (count(*) - count(target))::DOUBLE AS expected_customers
    FROM moves GROUP BY origin
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_customers * chance)
    FROM months JOIN chances ON origin = name_of_segment
    WHERE months_ahead < 12
    GROUP BY months_ahead, target
)
SELECT * FROM months
