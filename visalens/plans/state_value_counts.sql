SELECT state, CAST(COUNT(*) AS BIGINT) AS rows FROM petitions_raw GROUP BY state ORDER BY rows DESC, state ASC NULLS LAST
