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
decoded AS (
    SELECT CASE WHEN (length(title) >= 3 AND ((starts_with(title, 'b''') AND ends_with(title, '''')) OR (starts_with(title, 'b"') AND ends_with(title, '"')))) THEN url_decode(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(substr(title, 3, length(title) - 3), '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\\n', '%0A', 'g'), '\\r', '%0D', 'g'), '\\t', '%09', 'g'), '\\''', '''', 'g'), '\\"', '"', 'g'), '\\x([0-9a-fA-F]{2})', '%\1', 'g')) ELSE title END AS title, CASE WHEN (length(company) >= 3 AND ((starts_with(company, 'b''') AND ends_with(company, '''')) OR (starts_with(company, 'b"') AND ends_with(company, '"')))) THEN url_decode(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(substr(company, 3, length(company) - 3), '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\\n', '%0A', 'g'), '\\r', '%0D', 'g'), '\\t', '%09', 'g'), '\\''', '''', 'g'), '\\"', '"', 'g'), '\\x([0-9a-fA-F]{2})', '%\1', 'g')) ELSE company END AS company, CASE WHEN (length(location) >= 3 AND ((starts_with(location, 'b''') AND ends_with(location, '''')) OR (starts_with(location, 'b"') AND ends_with(location, '"')))) THEN url_decode(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(substr(location, 3, length(location) - 3), '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\\n', '%0A', 'g'), '\\r', '%0D', 'g'), '\\t', '%09', 'g'), '\\''', '''', 'g'), '\\"', '"', 'g'), '\\x([0-9a-fA-F]{2})', '%\1', 'g')) ELSE location END AS location,
        CASE WHEN (length(job_description) >= 3 AND ((starts_with(job_description, 'b''') AND ends_with(job_description, '''')) OR (starts_with(job_description, 'b"') AND ends_with(job_description, '"')))) THEN url_decode(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(substr(job_description, 3, length(job_description) - 3), '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\\n', '%0A', 'g'), '\\r', '%0D', 'g'), '\\t', '%09', 'g'), '\\''', '''', 'g'), '\\"', '"', 'g'), '\\x([0-9a-fA-F]{2})', '%\1', 'g')) ELSE job_description END AS description, source_file
    FROM postings_raw
    WHERE NOT (COALESCE(title = 'title', false) AND COALESCE(company = 'company', false)
        AND COALESCE(location = 'location', false) AND COALESCE(job_description = 'job description', false))
),
rows_of AS (
    SELECT 'filings' AS source, employer FROM salary_filings WHERE employer IS NOT NULL
    UNION ALL SELECT 'postings', regexp_replace(replace(replace(replace(company, ',', ''), 'inc', ''), 'Inc', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM decoded WHERE company IS NOT NULL
),
names AS (SELECT employer FROM rows_of UNION SELECT employer FROM clean),
keyed AS (
    SELECT 'join' AS rule, employer, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '[.&,\-/*^@#$%!?]', '', 'g'), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS key FROM (SELECT DISTINCT employer FROM names)
    UNION ALL SELECT 'petition' AS rule, employer, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?|[\s.]+co(m|rp)*[,\s]+', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '[.&,\-/*^@#$%!?]', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS key FROM (SELECT DISTINCT employer FROM names)
    UNION ALL SELECT 'salary' AS rule, employer, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '[.&,\-/*^@#$%!?]', '', 'g'), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|ltd|university|associates?| com | co | corp | com,| co,| corp,|group|holding|labs?', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|soft|web', '', 'g'), 'marketing|consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|usa', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS key FROM (SELECT DISTINCT employer FROM names)
    UNION ALL SELECT 'aggressive' AS rule, employer, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '[.&,\-/*^@#$%!?]', '', 'g'), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|corp|company|lp|ltd|university|associates?|com|co|group|(in)?corporat(ed?|ion)|holding|labs?', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|soft|web', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|usa', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS key FROM (SELECT DISTINCT employer FROM names)
),
petition_keys AS (SELECT DISTINCT rule, key FROM clean JOIN keyed USING (employer) WHERE key <> ''),
met AS (
    SELECT rule, source, k.key, p.key IS NOT NULL AS known
    FROM rows_of JOIN keyed k USING (employer) LEFT JOIN petition_keys p USING (rule, key)
)
SELECT rule, source, COUNT(*) AS records, COUNT(DISTINCT nullif(key, '')) AS keys, COUNT(DISTINCT CASE WHEN known THEN key END) AS matched_keys,
    COUNT(*) FILTER (known) AS matched_records, COUNT(*) FILTER (known) / COUNT(*) AS match_rate
FROM met GROUP BY rule, source
