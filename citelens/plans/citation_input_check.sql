-- citation_input_check: reference result in DuckDB SQL over the raw input tables.
SELECT arxiv_id, date, cit_day, 'bad_date' AS finding FROM citations
WHERE date IS NOT NULL AND (NOT regexp_matches(date, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') OR try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NULL)
UNION ALL
SELECT arxiv_id, date, cit_day, 'null_date' FROM citations WHERE date IS NULL
UNION ALL
SELECT arxiv_id, date, cit_day, 'null_cit_day' FROM citations WHERE cit_day IS NULL
UNION ALL
SELECT arxiv_id, date, cit_day, 'null_cit' FROM citations WHERE cit IS NULL
