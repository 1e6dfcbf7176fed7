WITH words AS (
    SELECT list_reverse(list_filter(string_split(lower(employer), ' '), lambda w: w <> '')) AS ws
    FROM salary_filings WHERE employer IS NOT NULL
),
positioned AS (
    SELECT p AS position, ws[p] AS word FROM words, range(1, 5) r(p) WHERE p <= len(ws)
),
counted AS (SELECT position, word, COUNT(*) AS filings FROM positioned GROUP BY position, word),
ranked AS (SELECT *, row_number() OVER (PARTITION BY position ORDER BY filings DESC, word ASC) AS rank FROM counted)
SELECT CAST(position AS INTEGER) AS position, CAST(rank AS INTEGER) AS rank, word, CAST(filings AS BIGINT) AS filings
FROM ranked WHERE rank <= 40 ORDER BY position, rank
