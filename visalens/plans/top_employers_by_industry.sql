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
g AS (
    SELECT employer, CAST(SUM(initial_approvals) AS BIGINT) AS initial_approvals,
        CAST(SUM(initial_denials) AS BIGINT) AS initial_denials
    FROM clean WHERE naics = 54 GROUP BY employer
),
ranked AS (SELECT *, row_number() OVER (ORDER BY initial_approvals DESC, employer ASC) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, employer, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?|[\s.]+co(m|rp)*[,\s]+', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '[.&,\-/*^@#$%!?]', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS employer_key, initial_approvals, initial_denials
FROM ranked WHERE rank <= 20 ORDER BY rank
