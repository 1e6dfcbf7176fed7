SELECT employer, employer_key, CASE WHEN contains(employer_key, 'amazon') THEN 'amazon' WHEN contains(employer_key, 'google') THEN 'google' WHEN contains(employer_key, 'facebook') THEN 'facebook' WHEN contains(employer_key, 'microsoft') THEN 'microsoft' WHEN contains(employer_key, 'netflix') THEN 'netflix' WHEN contains(employer_key, 'vmware') THEN 'vmware' WHEN contains(employer_key, 'nvidia') THEN 'nvidia' WHEN contains(employer_key, 'adobe') THEN 'adobe' WHEN contains(employer_key, 'linkedin') THEN 'linkedin' ELSE employer_key END AS alias
FROM (SELECT employer, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?|[\s.]+co(m|rp)*[,\s]+', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|\ssoft|web|solns', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?|consultancy|svcs|tech', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|[,\s]usa?', '', 'g'), '[.&,\-/*^@#$%!?]', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS employer_key
FROM (SELECT DISTINCT employer FROM petitions_raw WHERE employer IS NOT NULL))
