SELECT job_title, CASE WHEN starts_with(job_title, 'SOFTWARE') THEN 'SOFTWARE ENGINEER' WHEN starts_with(job_title, 'WEB DEVELOPER') THEN 'WEB DEVELOPER' WHEN starts_with(job_title, 'DATA ENGINEER') THEN 'DATA ENGINEER' WHEN starts_with(job_title, 'DATA SCIENTIST') THEN 'DATA SCIENTIST' WHEN starts_with(job_title, 'DATA ANALYST') THEN 'DATA ANALYST' ELSE 'NONE' END AS role FROM (SELECT DISTINCT job_title FROM salary_filings WHERE job_title IS NOT NULL)
