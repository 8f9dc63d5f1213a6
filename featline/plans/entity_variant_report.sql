-- Entity texts that collapse to one canonical form (trimmed, leading zeros removed).
WITH t AS (
    SELECT entity, 1 AS f, 0 AS l FROM facts WHERE entity IS NOT NULL
    UNION ALL
    SELECT entity, 0, 1 FROM spine WHERE entity IS NOT NULL
),
c AS (
    SELECT entity, f, l,
        CASE WHEN regexp_replace(regexp_replace(entity, '^\s+|\s+$', '', 'g'), '^0+', '') = ''
                  AND regexp_replace(entity, '^\s+|\s+$', '', 'g') <> '' THEN '0'
             ELSE regexp_replace(regexp_replace(entity, '^\s+|\s+$', '', 'g'), '^0+', '') END AS canonical
    FROM t
)
SELECT canonical, count(DISTINCT entity) AS n_variants, sum(f)::BIGINT AS n_fact_rows, sum(l)::BIGINT AS n_label_rows
FROM c GROUP BY canonical HAVING count(DISTINCT entity) >= 2
