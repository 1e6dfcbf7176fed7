WITH decoded AS (
    SELECT CASE WHEN (length(title) >= 3 AND ((starts_with(title, 'b''') AND ends_with(title, '''')) OR (starts_with(title, 'b"') AND ends_with(title, '"')))) THEN url_decode(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(substr(title, 3, length(title) - 3), '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\\n', '%0A', 'g'), '\\r', '%0D', 'g'), '\\t', '%09', 'g'), '\\''', '''', 'g'), '\\"', '"', 'g'), '\\x([0-9a-fA-F]{2})', '%\1', 'g')) ELSE title END AS title, CASE WHEN (length(company) >= 3 AND ((starts_with(company, 'b''') AND ends_with(company, '''')) OR (starts_with(company, 'b"') AND ends_with(company, '"')))) THEN url_decode(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(substr(company, 3, length(company) - 3), '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\\n', '%0A', 'g'), '\\r', '%0D', 'g'), '\\t', '%09', 'g'), '\\''', '''', 'g'), '\\"', '"', 'g'), '\\x([0-9a-fA-F]{2})', '%\1', 'g')) ELSE company END AS company, CASE WHEN (length(location) >= 3 AND ((starts_with(location, 'b''') AND ends_with(location, '''')) OR (starts_with(location, 'b"') AND ends_with(location, '"')))) THEN url_decode(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(substr(location, 3, length(location) - 3), '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\\n', '%0A', 'g'), '\\r', '%0D', 'g'), '\\t', '%09', 'g'), '\\''', '''', 'g'), '\\"', '"', 'g'), '\\x([0-9a-fA-F]{2})', '%\1', 'g')) ELSE location END AS location,
        CASE WHEN (length(job_description) >= 3 AND ((starts_with(job_description, 'b''') AND ends_with(job_description, '''')) OR (starts_with(job_description, 'b"') AND ends_with(job_description, '"')))) THEN url_decode(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(substr(job_description, 3, length(job_description) - 3), '%', '%25'), '+', '%2B'), '\\\\', '%5C', 'g'), '\\n', '%0A', 'g'), '\\r', '%0D', 'g'), '\\t', '%09', 'g'), '\\''', '''', 'g'), '\\"', '"', 'g'), '\\x([0-9a-fA-F]{2})', '%\1', 'g')) ELSE job_description END AS description, source_file
    FROM postings_raw
    WHERE NOT (COALESCE(title = 'title', false) AND COALESCE(company = 'company', false)
        AND COALESCE(location = 'location', false) AND COALESCE(job_description = 'job description', false))
)
SELECT * FROM decoded
