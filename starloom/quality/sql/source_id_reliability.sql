-- How the senders' numbers and the attribute tuples correspond.
WITH cases AS (
    SELECT dimension, unnest(['global', 'file']) AS scope
    FROM (VALUES ('customer'), ('seller'), ('product')) AS numbered (dimension)
),
pairs AS (
    SELECT DISTINCT
        dimension, scope, [source_id, if(scope = 'file', file_id, 0)] AS identifier, texts
    FROM ${sale_members} JOIN cases USING (dimension)
    WHERE source_id IS NOT NULL
),
counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY dimension, scope, identifier) AS its_members,
        count(*) OVER (PARTITION BY dimension, scope, texts) AS its_identifiers
    FROM pairs
)
SELECT
    dimension,
    scope,
    count(DISTINCT identifier) AS identifiers,
    count(DISTINCT texts) AS members,
    count(DISTINCT identifier) FILTER (its_members > 1) AS ambiguous_identifiers,
    count(DISTINCT texts) FILTER (its_identifiers > 1) AS split_members
FROM cases LEFT JOIN counted USING (dimension, scope)
GROUP BY ALL
