-- citations_duplicate_rows: reference result in DuckDB SQL over the raw input tables.
SELECT * FROM (
  SELECT arxiv_id, doi, date, cit_day, cit,
    count(*) OVER (PARTITION BY arxiv_id, doi, date, cit_day, cit) AS copies
  FROM citations
) WHERE copies > 1
