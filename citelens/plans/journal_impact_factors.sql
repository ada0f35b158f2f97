-- journal_impact_factors: reference result in DuckDB SQL over the raw input tables.
WITH clean_articles AS (
  SELECT lower(arxiv_id) AS arxiv_id, lower(doi) AS doi, srcid,
    CASE WHEN regexp_matches(preprint_date, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN CAST(try_strptime(substr(preprint_date, 1, 10), '%Y-%m-%d') AS DATE) END AS preprint_date,
    CASE WHEN regexp_matches(publication_date, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN CAST(try_strptime(substr(publication_date, 1, 10), '%Y-%m-%d') AS DATE) END AS publication_date,
    CAST(trunc(preprint_days) AS BIGINT) AS preprint_days,
    pre_publication_n_cit, post_publication_n_cit
  FROM articles
),
clean_citations AS (
  SELECT lower(arxiv_id) AS arxiv_id, doi, CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date, cit_day, cit
  FROM citations
  WHERE date IS NOT NULL AND cit_day IS NOT NULL
),
members AS (
  SELECT row_number() OVER () AS item, arxiv_id, publication_date, point,
    CASE WHEN regexp_matches(doi, '/[^.]*\.') THEN regexp_extract(doi, '^([^/]*/[^.]*)\.', 1) ELSE doi END AS journal
  FROM clean_articles JOIN (VALUES (2010), (2015), (2020)) AS points(point)
    ON year(publication_date) BETWEEN point - 4 AND point
  WHERE doi IS NOT NULL
),
cited AS (
  SELECT m.item, m.journal, m.point, coalesce(sum(c.cit), 0) AS n
  FROM members m LEFT JOIN clean_citations c
    ON c.arxiv_id = m.arxiv_id AND date_diff('day', m.publication_date, c.date) BETWEEN 0 AND 1095
  GROUP BY ALL
)
SELECT journal, CAST(point AS INTEGER) AS point, count(*) AS articles, CAST(sum(n) AS BIGINT) AS citations, sum(n) / count(*) AS impact_factor
FROM cited GROUP BY journal, point
