-- article_input_check: reference result in DuckDB SQL over the raw input tables.
SELECT arxiv_id, 'null_preprint_days' AS rule FROM articles WHERE preprint_days IS NULL
UNION ALL
SELECT arxiv_id, 'bad_preprint_days' FROM articles WHERE isnan(preprint_days) OR isinf(preprint_days)
UNION ALL
SELECT arxiv_id, 'bad_preprint_date' FROM articles
WHERE preprint_date IS NULL OR NOT regexp_matches(preprint_date, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') OR try_strptime(substr(preprint_date, 1, 10), '%Y-%m-%d') IS NULL
UNION ALL
SELECT arxiv_id, 'bad_publication_date' FROM articles
WHERE publication_date IS NULL OR NOT regexp_matches(publication_date, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') OR try_strptime(substr(publication_date, 1, 10), '%Y-%m-%d') IS NULL
UNION ALL
SELECT arxiv_id, 'repeated_id' FROM (
  SELECT arxiv_id, count(*) OVER (PARTITION BY lower(arxiv_id)) AS n FROM articles
) WHERE n > 1
