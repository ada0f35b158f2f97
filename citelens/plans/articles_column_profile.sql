-- articles_column_profile: reference result in DuckDB SQL over the raw input tables.
SELECT 'arxiv_id' AS "column", 1 AS position, 'string' AS type, CAST((SELECT count(arxiv_id) FROM articles) AS BIGINT) AS non_null
UNION ALL
SELECT 'doi' AS "column", 2 AS position, 'string' AS type, CAST((SELECT count(doi) FROM articles) AS BIGINT) AS non_null
UNION ALL
SELECT 'srcid' AS "column", 3 AS position, 'string' AS type, CAST((SELECT count(srcid) FROM articles) AS BIGINT) AS non_null
UNION ALL
SELECT 'preprint_date' AS "column", 4 AS position, 'string' AS type, CAST((SELECT count(preprint_date) FROM articles) AS BIGINT) AS non_null
UNION ALL
SELECT 'publication_date' AS "column", 5 AS position, 'string' AS type, CAST((SELECT count(publication_date) FROM articles) AS BIGINT) AS non_null
UNION ALL
SELECT 'preprint_days' AS "column", 6 AS position, 'double' AS type, CAST((SELECT count(CASE WHEN NOT isnan(preprint_days) THEN 1 END) FROM articles) AS BIGINT) AS non_null
UNION ALL
SELECT 'pre_publication_n_cit' AS "column", 7 AS position, 'bigint' AS type, CAST((SELECT count(pre_publication_n_cit) FROM articles) AS BIGINT) AS non_null
UNION ALL
SELECT 'post_publication_n_cit' AS "column", 8 AS position, 'bigint' AS type, CAST((SELECT count(post_publication_n_cit) FROM articles) AS BIGINT) AS non_null
