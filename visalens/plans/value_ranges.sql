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
)
SELECT * FROM (
    SELECT 'petitions' AS source, 'initial_approvals' AS column, CAST(MIN(initial_approvals) AS BIGINT) AS min_value, CAST(MAX(initial_approvals) AS BIGINT) AS max_value FROM clean
    UNION ALL SELECT 'petitions' AS source, 'initial_denials' AS column, CAST(MIN(initial_denials) AS BIGINT) AS min_value, CAST(MAX(initial_denials) AS BIGINT) AS max_value FROM clean
    UNION ALL SELECT 'petitions' AS source, 'continuing_approvals' AS column, CAST(MIN(continuing_approvals) AS BIGINT) AS min_value, CAST(MAX(continuing_approvals) AS BIGINT) AS max_value FROM clean
    UNION ALL SELECT 'petitions' AS source, 'continuing_denials' AS column, CAST(MIN(continuing_denials) AS BIGINT) AS min_value, CAST(MAX(continuing_denials) AS BIGINT) AS max_value FROM clean
    UNION ALL SELECT 'salaries', 'base_salary', CAST(MIN(base_salary) AS BIGINT), CAST(MAX(base_salary) AS BIGINT)
    FROM salary_filings
    WHERE employer IS NOT NULL AND job_title IS NOT NULL AND base_salary IS NOT NULL AND case_status IS NOT NULL
      AND state IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
)
