WITH marked AS (
    SELECT row_index, list_filter([
        CASE WHEN employer IS NULL OR job_title IS NULL OR base_salary IS NULL OR submit_date IS NULL OR start_date IS NULL
            OR year IS NULL OR month IS NULL THEN 'missing' END,
        CASE WHEN base_salary <= 0 THEN 'no_salary' END,
        CASE WHEN base_salary > 10 * (SELECT median(base_salary) FROM salary_filings) THEN 'salary_too_high' END,
        CASE WHEN start_date < submit_date THEN 'starts_before_submit' END,
        CASE WHEN state NOT IN (SELECT code FROM state_codes) THEN 'unknown_state' END,
        CASE WHEN row_index > MIN(row_index) OVER (PARTITION BY employer, job_title, base_salary, location, submit_date, start_date,
            case_status, state, year, month) THEN 'repeat' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM salary_filings
)
SELECT row_index, reasons FROM marked WHERE len(reasons) > 0
