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
), clean_filings AS (
    SELECT row_index, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '[.&,\-/*^@#$%!?]', '', 'g'), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|ltd|university|associates?| com | co | corp | com,| co,| corp,|group|holding|labs?', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|soft|web', '', 'g'), 'marketing|consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|usa', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS employer, employer AS employer_raw,
        CASE WHEN starts_with(job_title, 'SOFTWARE') THEN 'SOFTWARE ENGINEER' WHEN starts_with(job_title, 'WEB DEVELOPER') THEN 'WEB DEVELOPER' WHEN starts_with(job_title, 'DATA ENGINEER') THEN 'DATA ENGINEER' WHEN starts_with(job_title, 'DATA SCIENTIST') THEN 'DATA SCIENTIST' WHEN starts_with(job_title, 'DATA ANALYST') THEN 'DATA ANALYST' ELSE 'NONE' END AS job_title, base_salary, case_status, state, year, month
    FROM salary_filings
    WHERE employer IS NOT NULL AND job_title IS NOT NULL AND base_salary IS NOT NULL AND case_status IS NOT NULL
      AND state IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
),
rates AS (
    SELECT fiscal_year, state, employer, CAST(SUM(initial_approvals) AS BIGINT) AS initial_approvals,
        CAST(SUM(initial_denials) AS BIGINT) AS initial_denials
    FROM clean WHERE fiscal_year > 2011 GROUP BY fiscal_year, state, employer
),
rated AS (
    SELECT *, CASE WHEN (initial_approvals) + (initial_denials) = 0 THEN NULL ELSE CAST(initial_approvals AS DOUBLE) / ((initial_approvals) + (initial_denials)) END AS approval_rate FROM rates
),
salary_rates AS (
    SELECT fiscal_year, state, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '[.&,\-/*^@#$%!?]', '', 'g'), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|ltd|university|associates?| com | co | corp | com,| co,| corp,|group|holding|labs?', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|soft|web', '', 'g'), 'marketing|consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|usa', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS employer, approval_rate FROM rated WHERE approval_rate > 0
),
medians AS (
    SELECT year, state, employer, quantile_disc(base_salary, 0.5) AS salary_median FROM clean_filings GROUP BY year, state, employer
),
obs AS (
    SELECT m.year, r.approval_rate FROM medians m
    JOIN salary_rates r ON m.year = r.fiscal_year AND m.state = r.state AND m.employer = r.employer
    WHERE m.employer <> ''
),
counts AS (
    SELECT 0 AS step, 'raw_filings' AS stage, COUNT(*) AS n FROM salary_filings
    UNION ALL SELECT 1, 'clean_filings', COUNT(*) FROM clean_filings
    UNION ALL SELECT 2, 'median_groups', COUNT(*) FROM medians
    UNION ALL SELECT 3, 'rate_rows', COUNT(*) FROM salary_rates
    UNION ALL SELECT 4, 'joined', COUNT(*) FROM obs
    UNION ALL SELECT 5, 'zero_rate', COUNT(*) FROM obs WHERE approval_rate = 0
    UNION ALL SELECT 6, 'observations', COUNT(*) FROM obs WHERE approval_rate <> 0
)
SELECT CAST(step AS INTEGER) AS step, stage, CAST(n AS BIGINT) AS rows FROM counts
