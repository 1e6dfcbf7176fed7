WITH decoded AS (
    SELECT CASE WHEN (length(title) >= 3 AND ((starts_with(title, 'b''') AND ends_with(title, '''')) OR (starts_with(title, 'b"') AND ends_with(title, '"')))) THEN url_decode(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(substr(title, 3, length(title) - 3), '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\\n', '%0A', 'g'), '\\r', '%0D', 'g'), '\\t', '%09', 'g'), '\\''', '''', 'g'), '\\"', '"', 'g'), '\\x([0-9a-fA-F]{2})', '%\1', 'g')) ELSE title END AS title, CASE WHEN (length(company) >= 3 AND ((starts_with(company, 'b''') AND ends_with(company, '''')) OR (starts_with(company, 'b"') AND ends_with(company, '"')))) THEN url_decode(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(substr(company, 3, length(company) - 3), '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\\n', '%0A', 'g'), '\\r', '%0D', 'g'), '\\t', '%09', 'g'), '\\''', '''', 'g'), '\\"', '"', 'g'), '\\x([0-9a-fA-F]{2})', '%\1', 'g')) ELSE company END AS company, CASE WHEN (length(location) >= 3 AND ((starts_with(location, 'b''') AND ends_with(location, '''')) OR (starts_with(location, 'b"') AND ends_with(location, '"')))) THEN url_decode(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(substr(location, 3, length(location) - 3), '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\\n', '%0A', 'g'), '\\r', '%0D', 'g'), '\\t', '%09', 'g'), '\\''', '''', 'g'), '\\"', '"', 'g'), '\\x([0-9a-fA-F]{2})', '%\1', 'g')) ELSE location END AS location,
        CASE WHEN (length(job_description) >= 3 AND ((starts_with(job_description, 'b''') AND ends_with(job_description, '''')) OR (starts_with(job_description, 'b"') AND ends_with(job_description, '"')))) THEN url_decode(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(substr(job_description, 3, length(job_description) - 3), '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\\n', '%0A', 'g'), '\\r', '%0D', 'g'), '\\t', '%09', 'g'), '\\''', '''', 'g'), '\\"', '"', 'g'), '\\x([0-9a-fA-F]{2})', '%\1', 'g')) ELSE job_description END AS description, source_file
    FROM postings_raw
    WHERE NOT (COALESCE(title = 'title', false) AND COALESCE(company = 'company', false)
        AND COALESCE(location = 'location', false) AND COALESCE(job_description = 'job description', false))
)
SELECT title, company, source_file, CAST(CASE WHEN COALESCE(regexp_matches(lower(description), 'aws'), false) THEN 1 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'azure'), false) THEN 2 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'gcp|google\s*cloud'), false) THEN 4 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'kafka'), false) THEN 8 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'elasticsearch'), false) THEN 16 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'spark'), false) THEN 32 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'hadoop'), false) THEN 64 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'mapreduce'), false) THEN 128 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'docker'), false) THEN 256 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'k8s|kubernetes'), false) THEN 512 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'jenkins'), false) THEN 1024 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'maven'), false) THEN 2048 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'postgres'), false) THEN 4096 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'mysql'), false) THEN 8192 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'hive'), false) THEN 16384 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'mongo'), false) THEN 32768 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'cassandra'), false) THEN 65536 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'redis'), false) THEN 131072 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'hbase'), false) THEN 262144 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), '\.net'), false) THEN 524288 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'django'), false) THEN 1048576 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'flask'), false) THEN 2097152 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'spring'), false) THEN 4194304 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'node\.?js'), false) THEN 8388608 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'express\.?js'), false) THEN 16777216 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'angular'), false) THEN 33554432 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'vue'), false) THEN 67108864 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'react\.?js|react\s+native'), false) THEN 134217728 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'pytorch'), false) THEN 268435456 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'tensorflow'), false) THEN 536870912 ELSE 0 END + CASE WHEN COALESCE(regexp_matches(lower(description), 'mxnet'), false) THEN 1073741824 ELSE 0 END AS BIGINT) AS skill_mask FROM decoded
