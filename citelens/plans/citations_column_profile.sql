-- citations_column_profile: reference result in DuckDB SQL over the raw input tables.
SELECT 'arxiv_id' AS "column", 1 AS position, 'string' AS type, CAST((SELECT count(arxiv_id) FROM citations) AS BIGINT) AS non_null
UNION ALL
SELECT 'doi' AS "column", 2 AS position, 'string' AS type, CAST((SELECT count(doi) FROM citations) AS BIGINT) AS non_null
UNION ALL
SELECT 'date' AS "column", 3 AS position, 'string' AS type, CAST((SELECT count(date) FROM citations) AS BIGINT) AS non_null
UNION ALL
SELECT 'cit_day' AS "column", 4 AS position, 'bigint' AS type, CAST((SELECT count(cit_day) FROM citations) AS BIGINT) AS non_null
UNION ALL
SELECT 'cit' AS "column", 5 AS position, 'bigint' AS type, CAST((SELECT count(cit) FROM citations) AS BIGINT) AS non_null
