WITH lines AS (
    SELECT row_index, concat_ws(',', COALESCE(CAST(row_index AS VARCHAR), ''), COALESCE(CAST(employer AS VARCHAR), ''), COALESCE(CAST(job_title AS VARCHAR), ''), COALESCE(CAST(base_salary AS VARCHAR), ''), COALESCE(CAST(location AS VARCHAR), ''), COALESCE(CAST(submit_date AS VARCHAR), ''), COALESCE(CAST(start_date AS VARCHAR), ''), COALESCE(CAST(case_status AS VARCHAR), ''), COALESCE(CAST(state AS VARCHAR), ''), COALESCE(CAST(year AS VARCHAR), ''), COALESCE(CAST(month AS VARCHAR), '')) AS line FROM salary_filings
)
SELECT row_index, CAST(len(string_split(regexp_replace(line, ',+$', ''), ',')) AS INTEGER) AS fields,
    len(string_split(regexp_replace(line, ',+$', ''), ',')) = 11 AS kept
FROM lines
