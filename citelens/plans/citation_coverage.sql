-- citation_coverage: reference result in DuckDB SQL over the raw input tables.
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
timeline AS (
  SELECT c.arxiv_id, c.doi, c.date, c.cit_day AS days_from_preprint_posted, c.cit,
    a.preprint_date, a.publication_date,
    date_diff('day', a.publication_date, c.date) AS days_from_publication
  FROM clean_citations c JOIN cohort a ON c.arxiv_id = a.arxiv_id
),
coverage AS (
  SELECT a.arxiv_id,
    CASE
      WHEN EXISTS (SELECT 1 FROM timeline t WHERE t.arxiv_id = a.arxiv_id
                   AND (t.days_from_preprint_posted <= 365 OR t.days_from_publication BETWEEN 0 AND 365)) THEN 'in_window'
      WHEN EXISTS (SELECT 1 FROM timeline t WHERE t.arxiv_id = a.arxiv_id) THEN 'outside_window'
      ELSE 'never_cited'
    END AS coverage
  FROM cohort a
)
SELECT * FROM coverage
