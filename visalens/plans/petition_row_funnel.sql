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
),
counts AS (
    SELECT 0 AS step, 'raw' AS stage, COUNT(*) AS n FROM petitions_raw
    UNION ALL SELECT 1, 'complete', COUNT(*) FROM petitions_raw WHERE fiscal_year IS NOT NULL AND employer IS NOT NULL AND initial_approvals IS NOT NULL AND initial_denials IS NOT NULL AND continuing_approvals IS NOT NULL AND continuing_denials IS NOT NULL AND naics IS NOT NULL AND state IS NOT NULL
    UNION ALL SELECT 2, 'parsed', COUNT(*) FROM petitions_raw WHERE fiscal_year IS NOT NULL AND employer IS NOT NULL AND initial_approvals IS NOT NULL AND initial_denials IS NOT NULL AND continuing_approvals IS NOT NULL AND continuing_denials IS NOT NULL AND naics IS NOT NULL AND state IS NOT NULL AND TRY_CAST(replace(initial_approvals, ',', '') AS INTEGER) IS NOT NULL AND TRY_CAST(replace(initial_denials, ',', '') AS INTEGER) IS NOT NULL AND TRY_CAST(replace(continuing_approvals, ',', '') AS INTEGER) IS NOT NULL AND TRY_CAST(replace(continuing_denials, ',', '') AS INTEGER) IS NOT NULL
    UNION ALL SELECT 3, 'distinct', COUNT(*) FROM parsed
        WHERE initial_approvals IS NOT NULL AND initial_denials IS NOT NULL
          AND continuing_approvals IS NOT NULL AND continuing_denials IS NOT NULL
    UNION ALL SELECT 4, 'valid_state', COUNT(*) FROM clean
)
SELECT CAST(step AS INTEGER) AS step, stage, CAST(n AS BIGINT) AS rows,
    CAST(COALESCE(LAG(n) OVER (ORDER BY step) - n, 0) AS BIGINT) AS removed
FROM counts
