-- Spine rows that feature jobs drop or treat specially, one row per problem.
WITH s AS (
    SELECT *, CASE WHEN entity IS NOT NULL AND label_time IS NOT NULL
                   THEN min(label_id) OVER (PARTITION BY entity, label_time) END AS first_id
    FROM spine
),
p AS (
    SELECT label_id, unnest([
        CASE WHEN entity IS NULL OR entity = '' THEN 'entity' END,
        CASE WHEN regexp_matches(entity, '^\s|\s$') THEN 'spaces' END,
        CASE WHEN label_time IS NULL THEN 'time' END,
        CASE WHEN first_id < label_id THEN 'repeat' END,
        CASE WHEN target IS NULL THEN 'target' END
    ]) AS problem FROM s
)
SELECT label_id, problem FROM p WHERE problem IS NOT NULL
