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
), totals AS (
    SELECT employer, CAST(SUM(initial_approvals) AS BIGINT) AS initial_approvals,
        CAST(SUM(initial_denials) AS BIGINT) AS initial_denials,
        CAST(SUM(initial_approvals) + SUM(initial_denials) AS BIGINT) AS applications
    FROM (SELECT regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '[.&,\-/*^@#$%!?]', '', 'g'), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS employer, initial_approvals, initial_denials FROM clean WHERE fiscal_year > 2011)
    GROUP BY employer
), decoded AS (
    SELECT CASE WHEN (length(title) >= 3 AND ((starts_with(title, 'b''') AND ends_with(title, '''')) OR (starts_with(title, 'b"') AND ends_with(title, '"')))) THEN url_decode(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(substr(title, 3, length(title) - 3), '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\\n', '%0A', 'g'), '\\r', '%0D', 'g'), '\\t', '%09', 'g'), '\\''', '''', 'g'), '\\"', '"', 'g'), '\\x([0-9a-fA-F]{2})', '%\1', 'g')) ELSE title END AS title, CASE WHEN (length(company) >= 3 AND ((starts_with(company, 'b''') AND ends_with(company, '''')) OR (starts_with(company, 'b"') AND ends_with(company, '"')))) THEN url_decode(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(substr(company, 3, length(company) - 3), '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\\n', '%0A', 'g'), '\\r', '%0D', 'g'), '\\t', '%09', 'g'), '\\''', '''', 'g'), '\\"', '"', 'g'), '\\x([0-9a-fA-F]{2})', '%\1', 'g')) ELSE company END AS company, CASE WHEN (length(location) >= 3 AND ((starts_with(location, 'b''') AND ends_with(location, '''')) OR (starts_with(location, 'b"') AND ends_with(location, '"')))) THEN url_decode(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(substr(location, 3, length(location) - 3), '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\\n', '%0A', 'g'), '\\r', '%0D', 'g'), '\\t', '%09', 'g'), '\\''', '''', 'g'), '\\"', '"', 'g'), '\\x([0-9a-fA-F]{2})', '%\1', 'g')) ELSE location END AS location,
        CASE WHEN (length(job_description) >= 3 AND ((starts_with(job_description, 'b''') AND ends_with(job_description, '''')) OR (starts_with(job_description, 'b"') AND ends_with(job_description, '"')))) THEN url_decode(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(substr(job_description, 3, length(job_description) - 3), '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\\n', '%0A', 'g'), '\\r', '%0D', 'g'), '\\t', '%09', 'g'), '\\''', '''', 'g'), '\\"', '"', 'g'), '\\x([0-9a-fA-F]{2})', '%\1', 'g')) ELSE job_description END AS description, source_file
    FROM postings_raw
    WHERE NOT (COALESCE(title = 'title', false) AND COALESCE(company = 'company', false)
        AND COALESCE(location = 'location', false) AND COALESCE(job_description = 'job description', false))
),
profiles AS (
    SELECT company, role, bit_or(language_mask) AS language_mask, bit_or(skill_mask) AS skill_mask,
        bit_or(degree_mask) AS degree_mask
    FROM (
        SELECT regexp_replace(replace(replace(replace(company, ',', ''), 'inc', ''), 'Inc', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS company, CASE WHEN contains(lower(title), 'software') THEN 'Software Engineer' WHEN contains(lower(title), 'analy') THEN 'Data Analyst' WHEN contains(lower(title), 'scientist') THEN 'Data Scientist' WHEN contains(lower(title), 'developer') THEN 'Web Developer' WHEN contains(lower(title), 'machine') THEN 'Machine Learning Engineer' ELSE 'None' END AS role,
            CAST(CASE WHEN COALESCE(regexp_matches(lower(description), 'c/c\+\+|(\A|[\s,])c[\s,]|[\s,]c\z'), false) THEN 1 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'c\+\+'), false) THEN 2 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'python'), false) THEN 4 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(replace(lower(description), 'javascript', ' '), 'java'), false) THEN 8 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'javascript'), false) THEN 16 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(description, '[Gg]o[Ll]ang|(\A|[\s,])Go([\s,]|\z)'), false) THEN 32 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'scala'), false) THEN 64 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'c#'), false) THEN 128 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'sql'), false) THEN 256 ELSE 0 END AS BIGINT) AS language_mask, CAST(CASE WHEN COALESCE(regexp_matches(lower(description), 'aws'), false) THEN 1 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'azure'), false) THEN 2 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'gcp|google\s*cloud'), false) THEN 4 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'kafka'), false) THEN 8 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'elasticsearch'), false) THEN 16 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'spark'), false) THEN 32 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'hadoop'), false) THEN 64 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'mapreduce'), false) THEN 128 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'docker'), false) THEN 256 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'k8s|kubernetes'), false) THEN 512 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'jenkins'), false) THEN 1024 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'maven'), false) THEN 2048 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'postgres'), false) THEN 4096 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'mysql'), false) THEN 8192 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'hive'), false) THEN 16384 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'mongo'), false) THEN 32768 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'cassandra'), false) THEN 65536 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'redis'), false) THEN 131072 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'hbase'), false) THEN 262144 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), '\.net'), false) THEN 524288 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'django'), false) THEN 1048576 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'flask'), false) THEN 2097152 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'spring'), false) THEN 4194304 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'node\.?js'), false) THEN 8388608 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'express\.?js'), false) THEN 16777216 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'angular'), false) THEN 33554432 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'vue'), false) THEN 67108864 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'react\.?js|react\s+native'), false) THEN 134217728 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'pytorch'), false) THEN 268435456 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'tensorflow'), false) THEN 536870912 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'mxnet'), false) THEN 1073741824 ELSE 0 END AS BIGINT) AS skill_mask, CAST(CASE WHEN COALESCE(regexp_matches(lower(description), '(\A|[^a-z])(b\.*[as]\.*|bachelor[''’s]*)[\s,./]|[^a-z](b\.*[as]\.*|bachelor[''’s]*)\z'), false) THEN 1 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), '(\A|[^a-z])(m\.*s\.*|m\.*eng|master[''’s]*)[\s,./]|[^a-z](m\.*s\.*|m\.*eng|master[''’s]*)\z'), false) THEN 2 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'ph\.*d'), false) THEN 4 ELSE 0 END AS BIGINT) AS degree_mask
        FROM decoded WHERE company IS NOT NULL AND title IS NOT NULL
    ) GROUP BY company, role
), keyed_profiles AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(company), '[.&,\-/*^@#$%!?]', '', 'g'), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS employer FROM profiles),
pairs AS (SELECT t.initial_approvals, p.degree_mask FROM totals t JOIN keyed_profiles p ON t.employer = p.employer WHERE t.employer <> ''),
degs(bit, degree) AS (VALUES (0, 'BS'), (1, 'MS'), (2, 'PHD'))
SELECT degree, SUM(initial_approvals) / 8.0 AS approvals_per_year
FROM pairs, degs WHERE (degree_mask >> bit) & 1 = 1 GROUP BY degree
