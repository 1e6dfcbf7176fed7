WITH c AS (SELECT case_status, COUNT(*) AS records FROM salary_filings GROUP BY case_status)
SELECT case_status, CAST(records AS BIGINT) AS records, CAST(SUM(records) OVER () AS BIGINT) AS total,
    ROUND(CAST(records AS DOUBLE) / SUM(records) OVER (), 2) AS share
FROM c ORDER BY records DESC
