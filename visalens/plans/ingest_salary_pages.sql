WITH p AS (
    SELECT page_id, regexp_extract_all(html, '(?s)<tr[^>]*>(.*?)</tr>', 1) AS trs FROM salary_pages
),
h AS (
    SELECT page_id,
        list_transform(regexp_extract_all(trs[1], '(?s)<th[^>]*>(.*?)</th>', 1),
            lambda x: lower(regexp_replace(regexp_replace(x, '(?s)<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g'))) AS headers,
        list_filter(trs[2:], lambda r: contains(r, '<td')) AS data
    FROM p
),
r AS (
    SELECT page_id, headers, unnest(data) AS tr, generate_subscripts(data, 1) AS row_number FROM h
),
c AS (
    SELECT page_id, row_number, headers,
        list_transform(regexp_extract_all(tr, '(?s)<td[^>]*>(.*?)</td>', 1), lambda x: replace(replace(replace(replace(regexp_replace(x, '(?s)<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), ',', '')) AS cells
    FROM r
),
named AS (
    SELECT page_id, CAST(row_number AS INTEGER) AS row_number, CASE WHEN list_position(headers, 'employer') > 0 THEN cells[list_position(headers, 'employer')] END AS employer, CASE WHEN list_position(headers, 'job title') > 0 THEN cells[list_position(headers, 'job title')] END AS job_title,
        CASE WHEN list_position(headers, 'base salary') > 0 THEN cells[list_position(headers, 'base salary')] END AS salary, CASE WHEN list_position(headers, 'location') > 0 THEN cells[list_position(headers, 'location')] END AS location, CASE WHEN list_position(headers, 'submit date') > 0 THEN cells[list_position(headers, 'submit date')] END AS submit,
        CASE WHEN list_position(headers, 'start date') > 0 THEN cells[list_position(headers, 'start date')] END AS start, CASE WHEN list_position(headers, 'case status') > 0 THEN cells[list_position(headers, 'case status')] END AS case_status
    FROM c
)
SELECT page_id, row_number, employer, job_title,
    CASE WHEN regexp_full_match(salary, '[0-9]+') THEN TRY_CAST(salary AS BIGINT) END AS base_salary,
    location, CAST(try_strptime(submit, '%m/%d/%Y') AS DATE) AS submit_date,
    CAST(try_strptime(start, '%m/%d/%Y') AS DATE) AS start_date, case_status,
    NULLIF(regexp_extract(location, '(\S+)\s*$', 1), '') AS state,
    CAST(year(try_strptime(submit, '%m/%d/%Y')) AS INTEGER) AS year,
    CAST(month(try_strptime(submit, '%m/%d/%Y')) AS INTEGER) AS month
FROM named
