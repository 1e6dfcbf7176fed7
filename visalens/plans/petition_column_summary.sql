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
    SELECT 'fiscal_year' AS column, CAST(COUNT(fiscal_year) AS BIGINT) AS non_null, CAST(COUNT(DISTINCT fiscal_year) AS BIGINT) AS distinct_values,
        AVG(fiscal_year) AS mean, STDDEV_SAMP(fiscal_year) AS stddev, CAST(MIN(fiscal_year) AS DOUBLE) AS min_value,
        quantile_cont(fiscal_year, 0.25) AS q1, quantile_cont(fiscal_year, 0.5) AS median, quantile_cont(fiscal_year, 0.75) AS q3,
        CAST(MAX(fiscal_year) AS DOUBLE) AS max_value FROM clean
    UNION ALL SELECT 'initial_approvals' AS column, CAST(COUNT(initial_approvals) AS BIGINT) AS non_null, CAST(COUNT(DISTINCT initial_approvals) AS BIGINT) AS distinct_values,
        AVG(initial_approvals) AS mean, STDDEV_SAMP(initial_approvals) AS stddev, CAST(MIN(initial_approvals) AS DOUBLE) AS min_value,
        quantile_cont(initial_approvals, 0.25) AS q1, quantile_cont(initial_approvals, 0.5) AS median, quantile_cont(initial_approvals, 0.75) AS q3,
        CAST(MAX(initial_approvals) AS DOUBLE) AS max_value FROM clean
    UNION ALL SELECT 'initial_denials' AS column, CAST(COUNT(initial_denials) AS BIGINT) AS non_null, CAST(COUNT(DISTINCT initial_denials) AS BIGINT) AS distinct_values,
        AVG(initial_denials) AS mean, STDDEV_SAMP(initial_denials) AS stddev, CAST(MIN(initial_denials) AS DOUBLE) AS min_value,
        quantile_cont(initial_denials, 0.25) AS q1, quantile_cont(initial_denials, 0.5) AS median, quantile_cont(initial_denials, 0.75) AS q3,
        CAST(MAX(initial_denials) AS DOUBLE) AS max_value FROM clean
    UNION ALL SELECT 'continuing_approvals' AS column, CAST(COUNT(continuing_approvals) AS BIGINT) AS non_null, CAST(COUNT(DISTINCT continuing_approvals) AS BIGINT) AS distinct_values,
        AVG(continuing_approvals) AS mean, STDDEV_SAMP(continuing_approvals) AS stddev, CAST(MIN(continuing_approvals) AS DOUBLE) AS min_value,
        quantile_cont(continuing_approvals, 0.25) AS q1, quantile_cont(continuing_approvals, 0.5) AS median, quantile_cont(continuing_approvals, 0.75) AS q3,
        CAST(MAX(continuing_approvals) AS DOUBLE) AS max_value FROM clean
    UNION ALL SELECT 'continuing_denials' AS column, CAST(COUNT(continuing_denials) AS BIGINT) AS non_null, CAST(COUNT(DISTINCT continuing_denials) AS BIGINT) AS distinct_values,
        AVG(continuing_denials) AS mean, STDDEV_SAMP(continuing_denials) AS stddev, CAST(MIN(continuing_denials) AS DOUBLE) AS min_value,
        quantile_cont(continuing_denials, 0.25) AS q1, quantile_cont(continuing_denials, 0.5) AS median, quantile_cont(continuing_denials, 0.75) AS q3,
        CAST(MAX(continuing_denials) AS DOUBLE) AS max_value FROM clean
    UNION ALL SELECT 'naics' AS column, CAST(COUNT(naics) AS BIGINT) AS non_null, CAST(COUNT(DISTINCT naics) AS BIGINT) AS distinct_values,
        AVG(naics) AS mean, STDDEV_SAMP(naics) AS stddev, CAST(MIN(naics) AS DOUBLE) AS min_value,
        quantile_cont(naics, 0.25) AS q1, quantile_cont(naics, 0.5) AS median, quantile_cont(naics, 0.75) AS q3,
        CAST(MAX(naics) AS DOUBLE) AS max_value FROM clean
)
