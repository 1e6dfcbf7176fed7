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
base AS (SELECT CASE WHEN contains(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?|[\s.]+co(m|rp)*[,\s]+', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '[.&,\-/*^@#$%!?]', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'amazon') THEN 'amazon' WHEN contains(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?|[\s.]+co(m|rp)*[,\s]+', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '[.&,\-/*^@#$%!?]', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'google') THEN 'google' WHEN contains(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?|[\s.]+co(m|rp)*[,\s]+', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '[.&,\-/*^@#$%!?]', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'facebook') THEN 'facebook' WHEN contains(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?|[\s.]+co(m|rp)*[,\s]+', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '[.&,\-/*^@#$%!?]', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'microsoft') THEN 'microsoft' WHEN contains(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?|[\s.]+co(m|rp)*[,\s]+', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '[.&,\-/*^@#$%!?]', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'netflix') THEN 'netflix' WHEN contains(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?|[\s.]+co(m|rp)*[,\s]+', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '[.&,\-/*^@#$%!?]', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'vmware') THEN 'vmware' WHEN contains(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?|[\s.]+co(m|rp)*[,\s]+', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '[.&,\-/*^@#$%!?]', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'nvidia') THEN 'nvidia' WHEN contains(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?|[\s.]+co(m|rp)*[,\s]+', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '[.&,\-/*^@#$%!?]', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'adobe') THEN 'adobe' WHEN contains(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?|[\s.]+co(m|rp)*[,\s]+', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '[.&,\-/*^@#$%!?]', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'linkedin') THEN 'linkedin' ELSE regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?|[\s.]+co(m|rp)*[,\s]+', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '[.&,\-/*^@#$%!?]', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS employer, fiscal_year, initial_approvals FROM clean),
wide AS (
    SELECT employer,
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
    FROM base GROUP BY employer
)
SELECT * FROM wide ORDER BY "2019" DESC NULLS LAST, employer
