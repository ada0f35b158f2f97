-- time_to_first_citation: reference result in DuckDB SQL over the raw input tables.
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
cited AS (
  SELECT arxiv_id, min(cit_day) AS day FROM clean_citations WHERE cit > 0 GROUP BY arxiv_id
),
genders AS (
  SELECT lower(doi_code) AS doi, min(gender) AS gender FROM authorships
  WHERE author_seq = 1 GROUP BY lower(doi_code) HAVING count(DISTINCT gender) = 1
),
waits AS (
  SELECT g.gender, c.day IS NOT NULL AS cited,
    greatest(0, coalesce(c.day, date_diff('day', a.preprint_date, (SELECT max(date) FROM clean_citations)))) AS day
  FROM clean_articles a LEFT JOIN cited c ON c.arxiv_id = a.arxiv_id LEFT JOIN genders g ON g.doi = a.doi
),
days AS (
  SELECT gender, day, count(*) FILTER (WHERE cited) AS events,
    CAST(sum(count(*)) OVER (PARTITION BY gender ORDER BY day DESC) AS BIGINT) AS at_risk
  FROM waits GROUP BY gender, day
)
SELECT gender, day, at_risk, events,
  product(1 - events / at_risk) OVER (PARTITION BY gender ORDER BY day) AS uncited_share
FROM days WHERE events > 0
