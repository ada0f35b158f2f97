-- shared_doi_articles: reference result in DuckDB SQL over the raw input tables.
SELECT * FROM (
  SELECT lower(doi) AS doi, lower(arxiv_id) AS arxiv_id, count(*) OVER (PARTITION BY lower(doi)) AS articles
  FROM articles WHERE doi IS NOT NULL
) WHERE articles > 1
