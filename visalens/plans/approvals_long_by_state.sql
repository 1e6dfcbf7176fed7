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
base AS (SELECT state AS state, fiscal_year, initial_approvals FROM clean),
wide AS (
    SELECT state,
    CAST(SUM(initial_approvals) FILTER (WHERE fiscal_year = 2009) AS BIGINT) AS "2009",
    CAST(SUM(initial_approvals) FILTER (WHERE fiscal_year = 2010) AS BIGINT) AS "2010",
    CAST(SUM(initial_approvals) FILTER (WHERE fiscal_year = 2011) AS BIGINT) AS "2011",
    CAST(SUM(initial_approvals) FILTER (WHERE fiscal_year = 2012) AS BIGINT) AS "2012",
    CAST(SUM(initial_approvals) FILTER (WHERE fiscal_year = 2013) AS BIGINT) AS "2013",
    CAST(SUM(initial_approvals) FILTER (WHERE fiscal_year = 2014) AS BIGINT) AS "2014",
    CAST(SUM(initial_approvals) FILTER (WHERE fiscal_year = 2015) AS BIGINT) AS "2015",
    CAST(SUM(initial_approvals) FILTER (WHERE fiscal_year = 2016) AS BIGINT) AS "2016",
    CAST(SUM(initial_approvals) FILTER (WHERE fiscal_year = 2017) AS BIGINT) AS "2017",
    CAST(SUM(initial_approvals) FILTER (WHERE fiscal_year = 2018) AS BIGINT) AS "2018",
    CAST(SUM(initial_approvals) FILTER (WHERE fiscal_year = 2019) AS BIGINT) AS "2019",
    CAST(SUM(initial_approvals) FILTER (WHERE fiscal_year BETWEEN 2009 AND 2019) AS BIGINT) AS total
    FROM base GROUP BY state
)
SELECT state, CAST(fiscal_year AS INTEGER) AS fiscal_year, CAST(approvals AS BIGINT) AS approvals FROM (
    SELECT state, 2009 AS fiscal_year, "2009" AS approvals FROM wide
    UNION ALL SELECT state, 2010 AS fiscal_year, "2010" AS approvals FROM wide
    UNION ALL SELECT state, 2011 AS fiscal_year, "2011" AS approvals FROM wide
    UNION ALL SELECT state, 2012 AS fiscal_year, "2012" AS approvals FROM wide
    UNION ALL SELECT state, 2013 AS fiscal_year, "2013" AS approvals FROM wide
    UNION ALL SELECT state, 2014 AS fiscal_year, "2014" AS approvals FROM wide
    UNION ALL SELECT state, 2015 AS fiscal_year, "2015" AS approvals FROM wide
    UNION ALL SELECT state, 2016 AS fiscal_year, "2016" AS approvals FROM wide
    UNION ALL SELECT state, 2017 AS fiscal_year, "2017" AS approvals FROM wide
    UNION ALL SELECT state, 2018 AS fiscal_year, "2018" AS approvals FROM wide
    UNION ALL SELECT state, 2019 AS fiscal_year, "2019" AS approvals FROM wide
) WHERE state IN ('CA', 'NY', 'NJ', 'TX', 'WA')
