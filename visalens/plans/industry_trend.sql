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
t AS (SELECT fiscal_year, CAST(SUM(initial_approvals + continuing_approvals) AS BIGINT) AS total_approvals,
        CAST(SUM(initial_denials + continuing_denials) AS BIGINT) AS total_denials,
        CAST(SUM(initial_approvals + continuing_approvals + initial_denials + continuing_denials) AS BIGINT) AS total_applications
    FROM clean WHERE naics = 54 GROUP BY fiscal_year)
SELECT *, CASE WHEN total_applications = 0 THEN NULL ELSE CAST(total_approvals AS DOUBLE) / total_applications END AS approval_rate
FROM t ORDER BY fiscal_year DESC
