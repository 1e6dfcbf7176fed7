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
)
SELECT fiscal_year, state, employer AS employer_raw, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '[.&,\-/*^@#$%!?]', '', 'g'), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|ltd|university|associates?| com | co | corp | com,| co,| corp,|group|holding|labs?', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|soft|web', '', 'g'), 'marketing|consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|usa', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS employer, approval_rate
FROM rated WHERE approval_rate > 0
