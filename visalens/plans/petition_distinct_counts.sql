WITH parsed AS (
    SELECT DISTINCT fiscal_year, employer,
        TRY_CAST(replace(initial_approvals, ',', '') AS INTEGER) AS initial_approvals,
        TRY_CAST(replace(initial_denials, ',', '') AS INTEGER) AS initial_denials,
        TRY_CAST(replace(continuing_approvals, ',', '') AS INTEGER) AS continuing_approvals,
        TRY_CAST(replace(continuing_denials, ',', '') AS INTEGER) AS continuing_denials,
        naics, state
    FROM petitions_raw
    WHERE fiscal_year IS NOT NULL AND employer IS NOT NULL AND initial_approvals IS NOT NULL
      AND initial_denials IS NOT NULL AND continuing_approvals IS NOT NULL
      AND continuing_denials IS NOT NULL AND naics IS NOT NULL AND state IS NOT NULL
),
clean AS (
    SELECT fiscal_year, employer, initial_approvals, initial_denials, continuing_approvals,
        continuing_denials, naics, CASE WHEN state = 'NEW YORK' THEN 'NY' ELSE state END AS state
    FROM parsed
    WHERE initial_approvals IS NOT NULL AND initial_denials IS NOT NULL
      AND continuing_approvals IS NOT NULL AND continuing_denials IS NOT NULL
      AND regexp_matches(state, '[A-Z][A-Z]')
)
SELECT * FROM (
    SELECT 'fiscal_year' AS column, CAST(COUNT(DISTINCT fiscal_year) AS BIGINT) AS distinct_values FROM clean
    UNION ALL SELECT 'employer' AS column, CAST(COUNT(DISTINCT employer) AS BIGINT) AS distinct_values FROM clean
    UNION ALL SELECT 'initial_approvals' AS column, CAST(COUNT(DISTINCT initial_approvals) AS BIGINT) AS distinct_values FROM clean
    UNION ALL SELECT 'initial_denials' AS column, CAST(COUNT(DISTINCT initial_denials) AS BIGINT) AS distinct_values FROM clean
    UNION ALL SELECT 'continuing_approvals' AS column, CAST(COUNT(DISTINCT continuing_approvals) AS BIGINT) AS distinct_values FROM clean
    UNION ALL SELECT 'continuing_denials' AS column, CAST(COUNT(DISTINCT continuing_denials) AS BIGINT) AS distinct_values FROM clean
    UNION ALL SELECT 'naics' AS column, CAST(COUNT(DISTINCT naics) AS BIGINT) AS distinct_values FROM clean
    UNION ALL SELECT 'state' AS column, CAST(COUNT(DISTINCT state) AS BIGINT) AS distinct_values FROM clean
    UNION ALL SELECT 'employer_key', CAST(COUNT(DISTINCT regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '[.&,\-/*^@#$%!?]', '', 'g'), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS BIGINT)
        FROM (SELECT DISTINCT employer FROM clean WHERE fiscal_year > 2011)
)
