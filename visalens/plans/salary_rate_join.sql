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
t AS (SELECT employer, CAST(SUM(initial_approvals + continuing_approvals) AS BIGINT) AS total_approvals,
        CAST(SUM(initial_denials + continuing_denials) AS BIGINT) AS total_denials,
        CAST(SUM(initial_approvals + continuing_approvals + initial_denials + continuing_denials) AS BIGINT) AS total_applications
    FROM clean WHERE fiscal_year > 2011 GROUP BY employer),
r AS (
    SELECT employer, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '[.&,\-/*^@#$%!?]', '', 'g'), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS employer_key, total_approvals,
        CASE WHEN total_applications = 0 THEN NULL ELSE CAST(total_approvals AS DOUBLE) / total_applications END AS approval_rate
    FROM t
),
f AS (SELECT row_index, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer_raw), '[.&,\-/*^@#$%!?]', '', 'g'), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS employer_key, job_title, base_salary FROM clean_filings)
SELECT f.row_index, f.employer_key, f.job_title, f.base_salary, r.employer, r.total_approvals, r.approval_rate
FROM f JOIN r ON f.employer_key = r.employer_key WHERE f.employer_key <> ''
