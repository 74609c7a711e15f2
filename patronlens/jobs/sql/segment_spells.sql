WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY as_of)
        - row_number() OVER (PARTITION BY profile_id, macro_segment, audience_type ORDER BY as_of) AS run
    FROM segment_backfill
)
SELECT profile_id, min(as_of) AS valid_from,
    lead(min(as_of)) OVER (PARTITION BY profile_id ORDER BY min(as_of)) AS valid_to,
    macro_segment, audience_type, count(*) AS snapshots
FROM runs
GROUP BY profile_id, macro_segment, audience_type, run
