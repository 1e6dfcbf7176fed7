WITH pairs AS (
    SELECT DISTINCT tax_id, employer FROM petitions_raw WHERE tax_id IS NOT NULL AND employer IS NOT NULL
),
by_tax AS (SELECT tax_id, COUNT(*) AS n FROM pairs GROUP BY tax_id),
by_name AS (SELECT employer, COUNT(*) AS n FROM pairs GROUP BY employer)
SELECT 'tax_id_to_employer' AS direction, CAST(COUNT(*) AS BIGINT) AS keys,
    CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS ambiguous, CAST(MAX(n) AS BIGINT) AS max_values FROM by_tax
UNION ALL
SELECT 'employer_to_tax_id', CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT), CAST(MAX(n) AS BIGINT) FROM by_name
