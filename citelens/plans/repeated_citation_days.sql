-- repeated_citation_days: reference result in DuckDB SQL over the raw input tables.
SELECT * FROM (
  SELECT arxiv_id, doi, date, cit_day, cit,
    count(*) OVER (PARTITION BY lower(arxiv_id),
      CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN substr(date, 1, 10) ELSE date END) AS rows_for_day
  FROM citations WHERE date IS NOT NULL
) WHERE rows_for_day > 1
