-- author_h_index: reference result in DuckDB SQL over the raw input tables.
WITH clean_articles AS (
  SELECT lower(arxiv_id) AS arxiv_id, lower(doi) AS doi, srcid,
    CASE WHEN regexp_matches(preprint_date, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN CAST(try_strptime(substr(preprint_date, 1, 10), '%Y-%m-%d') AS DATE) END AS preprint_date,
    CASE WHEN regexp_matches(publication_date, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN CAST(try_strptime(substr(publication_date, 1, 10), '%Y-%m-%d') AS DATE) END AS publication_date,
    CAST(trunc(preprint_days) AS BIGINT) AS preprint_days,
    pre_publication_n_cit, post_publication_n_cit
  FROM articles
),
cohort AS (
  SELECT * FROM clean_articles
  WHERE preprint_days >= 365 AND publication_date <= DATE '2016-12-31'
),
clean_citations AS (
  SELECT lower(arxiv_id) AS arxiv_id, doi, CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date, cit_day, cit
  FROM citations
  WHERE date IS NOT NULL AND cit_day IS NOT NULL
),
cited AS (
  SELECT a.arxiv_id, a.doi, CAST(coalesce(sum(c.cit), 0) AS BIGINT) AS c
  FROM clean_articles a LEFT JOIN clean_citations c ON a.arxiv_id = c.arxiv_id
  GROUP BY a.arxiv_id, a.doi
),
owned AS (
  SELECT DISTINCT s.cluster_id, a.arxiv_id, a.c
  FROM authorships s JOIN cited a ON lower(s.doi_code) = a.doi
  WHERE s.cluster_id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY c DESC, arxiv_id) AS place FROM owned
)
SELECT cluster_id, count(*) AS articles, CAST(sum(c) AS BIGINT) AS citations,
  count(*) FILTER (WHERE c >= place) AS h_index,
  CASE WHEN sum(c) >= 0 THEN 0.54 * sqrt(sum(c)) END AS pseudo_h
FROM ranked GROUP BY cluster_id
