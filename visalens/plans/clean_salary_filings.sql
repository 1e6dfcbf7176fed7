WITH clean_filings AS (
    SELECT row_index, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '[.&,\-/*^@#$%!?]', '', 'g'), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|ltd|university|associates?| com | co | corp | com,| co,| corp,|group|holding|labs?', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|soft|web', '', 'g'), 'marketing|consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|usa', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS employer, employer AS employer_raw,
        CASE WHEN starts_with(job_title, 'SOFTWARE') THEN 'SOFTWARE ENGINEER' WHEN starts_with(job_title, 'WEB DEVELOPER') THEN 'WEB DEVELOPER' WHEN starts_with(job_title, 'DATA ENGINEER') THEN 'DATA ENGINEER' WHEN starts_with(job_title, 'DATA SCIENTIST') THEN 'DATA SCIENTIST' WHEN starts_with(job_title, 'DATA ANALYST') THEN 'DATA ANALYST' ELSE 'NONE' END AS job_title, base_salary, case_status, state, year, month
    FROM salary_filings
    WHERE employer IS NOT NULL AND job_title IS NOT NULL AND base_salary IS NOT NULL AND case_status IS NOT NULL
      AND state IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
)
SELECT * FROM clean_filings
