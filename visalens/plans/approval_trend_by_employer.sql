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
top AS (SELECT employer FROM clean GROUP BY employer ORDER BY COUNT(*) DESC, employer ASC LIMIT 1)
SELECT fiscal_year, CAST(SUM(initial_approvals) AS BIGINT) AS initial_approvals,
    CAST(SUM(initial_denials) AS BIGINT) AS initial_denials,
    CASE WHEN (SUM(initial_approvals)) + (SUM(initial_denials)) = 0 THEN NULL ELSE CAST(SUM(initial_approvals) AS DOUBLE) / ((SUM(initial_approvals)) + (SUM(initial_denials))) END AS approval_rate
FROM clean WHERE employer IN (SELECT employer FROM top) GROUP BY fiscal_year ORDER BY fiscal_year DESC
