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
rates AS (
    SELECT fiscal_year, state, employer, CAST(SUM(initial_approvals) AS BIGINT) AS initial_approvals,
        CAST(SUM(initial_denials) AS BIGINT) AS initial_denials
    FROM clean WHERE fiscal_year > 2011 GROUP BY fiscal_year, state, employer
),
rated AS (
    SELECT *, CASE WHEN (initial_approvals) + (initial_denials) = 0 THEN NULL ELSE CAST(initial_approvals AS DOUBLE) / ((initial_approvals) + (initial_denials)) END AS approval_rate FROM rates
),
kept AS (SELECT fiscal_year, approval_rate FROM rated WHERE approval_rate > 0),
stats AS (
    SELECT fiscal_year, CAST(COUNT(approval_rate) AS BIGINT) AS n, quantile_cont(approval_rate, 0.25) AS q1, quantile_cont(approval_rate, 0.5) AS median,
        quantile_cont(approval_rate, 0.75) AS q3
    FROM kept GROUP BY fiscal_year
)
SELECT s.fiscal_year, s.n, s.q1, s.median, s.q3,
    MIN(CAST(v.approval_rate AS DOUBLE)) FILTER (WHERE v.approval_rate >= s.q1 - 1.5 * (s.q3 - s.q1) AND v.approval_rate <= s.q3 + 1.5 * (s.q3 - s.q1)) AS lower_whisker,
    MAX(CAST(v.approval_rate AS DOUBLE)) FILTER (WHERE v.approval_rate >= s.q1 - 1.5 * (s.q3 - s.q1) AND v.approval_rate <= s.q3 + 1.5 * (s.q3 - s.q1)) AS upper_whisker,
    CAST(COUNT(*) FILTER (WHERE v.approval_rate < s.q1 - 1.5 * (s.q3 - s.q1) OR v.approval_rate > s.q3 + 1.5 * (s.q3 - s.q1)) AS BIGINT) AS outliers
FROM kept v JOIN stats s ON v.fiscal_year = s.fiscal_year
GROUP BY s.fiscal_year, s.n, s.q1, s.median, s.q3
