-- date_offset_sensitivity: reference result in DuckDB SQL over the raw input tables.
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
readings AS (
  SELECT a.arxiv_id, a.preprint_days >= 365 AS eligible_given,
    date_diff('day', a.preprint_date, a.publication_date) >= 365 AS eligible_by_dates,
    CAST(coalesce(sum(c.cit) FILTER (WHERE c.cit_day <= 365), 0) AS BIGINT) AS given,
    CAST(coalesce(sum(c.cit) FILTER (WHERE date_diff('day', a.preprint_date, c.date) <= 365), 0) AS BIGINT) AS by_dates
  FROM clean_articles a LEFT JOIN clean_citations c ON a.arxiv_id = c.arxiv_id
  WHERE a.publication_date <= DATE '2016-12-31'
  GROUP BY ALL
)
SELECT arxiv_id, eligible_given, eligible_by_dates,
  CASE WHEN eligible_given THEN given END AS preprint_given,
  CASE WHEN eligible_by_dates THEN by_dates END AS preprint_by_dates
FROM readings
WHERE eligible_given <> eligible_by_dates OR (eligible_given AND given <> by_dates)
