SELECT employer, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(employer), '[.&,\-/*^@#$%!?]', '', 'g'), '(?s)\(.*\)', '', 'g'), 'inc|llc|limited|corp|company|lp|ltd|university|associates?|com|co|group|(in)?corporat(ed?|ion)|holding|labs?', '', 'g'), 'services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|soft|web', '', 'g'), 'consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]|information|business|networks?|resources?', '', 'g'), 'international|global|americas?|[,\s]us[,\s]|usa', '', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS employer_key
FROM (SELECT DISTINCT employer FROM salary_filings WHERE employer IS NOT NULL)
