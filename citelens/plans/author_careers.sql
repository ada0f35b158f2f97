-- author_careers: reference result in DuckDB SQL over the raw input tables.
WITH clean_articles AS (
  SELECT lower(arxiv_id) AS arxiv_id, lower(doi) AS doi, srcid,
    CASE WHEN regexp_matches(preprint_date, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN CAST(try_strptime(substr(preprint_date, 1, 10), '%Y-%m-%d') AS DATE) END AS preprint_date,
    CASE WHEN regexp_matches(publication_date, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN CAST(try_strptime(substr(publication_date, 1, 10), '%Y-%m-%d') AS DATE) END AS publication_date,
    CAST(trunc(preprint_days) AS BIGINT) AS preprint_days,
    pre_publication_n_cit, post_publication_n_cit
  FROM articles
),
works AS (
  SELECT doi, year(min(publication_date)) AS year FROM clean_articles WHERE doi IS NOT NULL GROUP BY doi
),
author_rows AS (
  SELECT w.doi, w.year, s.cluster_id, s.author_seq, max(s.author_seq) OVER (PARTITION BY w.doi) AS last_seq
  FROM authorships s JOIN works w ON lower(s.doi_code) = w.doi
),
met AS (
  SELECT a.cluster_id, count(DISTINCT b.cluster_id) AS coauthors
  FROM (SELECT DISTINCT doi, cluster_id FROM author_rows) a JOIN (SELECT DISTINCT doi, cluster_id FROM author_rows) b
    ON a.doi = b.doi AND a.cluster_id <> b.cluster_id
  GROUP BY a.cluster_id
)
SELECT r.cluster_id, count(DISTINCT doi) AS works, CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
  count(DISTINCT doi) FILTER (WHERE author_seq = 1) AS first_author_works,
  count(DISTINCT doi) FILTER (WHERE author_seq = last_seq) AS last_author_works,
  CAST(min(year) FILTER (WHERE author_seq = last_seq) AS INTEGER) AS first_year_as_last,
  coalesce(any_value(m.coauthors), 0) AS coauthors
FROM author_rows r LEFT JOIN met m ON m.cluster_id = r.cluster_id
WHERE r.cluster_id IS NOT NULL
GROUP BY r.cluster_id
