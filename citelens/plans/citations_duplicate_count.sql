-- citations_duplicate_count: reference result in DuckDB SQL over the raw input tables.
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT arxiv_id, doi, date, cit_day, cit FROM citations)) AS BIGINT) AS distinct_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT arxiv_id, doi, date, cit_day, cit FROM citations)) AS BIGINT) AS surplus
FROM citations
