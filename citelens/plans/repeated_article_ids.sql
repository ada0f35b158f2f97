-- repeated_article_ids: reference result in DuckDB SQL over the raw input tables.
SELECT * FROM (
  SELECT arxiv_id, doi, srcid, preprint_date, publication_date, preprint_days,
    pre_publication_n_cit, post_publication_n_cit,
    count(*) OVER (PARTITION BY lower(arxiv_id)) AS occurrences
  FROM articles
) WHERE occurrences > 1
