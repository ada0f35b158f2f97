-- article_author_dataset: reference result in DuckDB SQL over the raw input tables.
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
pre AS (
  SELECT arxiv_id,
    first(doi ORDER BY date, doi) FILTER (WHERE doi IS NOT NULL) AS doi,
    first(date ORDER BY date, doi) FILTER (WHERE doi IS NOT NULL) AS doi_date,
    CAST(sum(coalesce(cit, 0)) AS BIGINT) AS total,
    count(*) AS n_rows
  FROM timeline WHERE days_from_preprint_posted <= 365
  GROUP BY arxiv_id
),
post AS (
  SELECT arxiv_id,
    first(doi ORDER BY date, doi) FILTER (WHERE doi IS NOT NULL) AS doi,
    first(date ORDER BY date, doi) FILTER (WHERE doi IS NOT NULL) AS doi_date,
    CAST(sum(coalesce(cit, 0)) AS BIGINT) AS total,
    count(*) AS n_rows
  FROM timeline WHERE days_from_publication BETWEEN 0 AND 365
  GROUP BY arxiv_id
),
combined AS (
  SELECT coalesce(post.arxiv_id, pre.arxiv_id) AS arxiv_id,
    post.total AS post_total, pre.total AS pre_total,
    CASE
      WHEN pre.doi IS NULL THEN post.doi
      WHEN post.doi IS NULL THEN pre.doi
      WHEN pre.doi_date < post.doi_date OR (pre.doi_date = post.doi_date AND pre.doi <= post.doi) THEN pre.doi
      ELSE post.doi
    END AS window_doi
  FROM post FULL OUTER JOIN pre ON post.arxiv_id = pre.arxiv_id
),
article_citations AS (
  SELECT a.arxiv_id,
    CASE WHEN w.arxiv_id IS NOT NULL THEN w.window_doi ELSE a.doi END AS doi,
    CAST(coalesce(w.post_total, 0) AS BIGINT) AS postprint_citations_1styear,
    a.preprint_date, a.publication_date,
    CAST(coalesce(w.pre_total, 0) AS BIGINT) AS preprint_citations_1styear
  FROM cohort a LEFT JOIN combined w ON a.arxiv_id = w.arxiv_id
),
author_rows AS (
  SELECT DISTINCT lower(doi_code) AS doi, author_seq, affiliation_seq, cluster_id, gender, organization_enhanced, country
  FROM authorships WHERE doi_code IS NOT NULL
),
positions AS (
  SELECT *, max(author_seq) OVER (PARTITION BY doi) AS last_seq FROM author_rows
),
role_rows AS (
  SELECT 'first' AS role, * FROM positions WHERE author_seq = 1 AND affiliation_seq = 1
  UNION ALL
  SELECT 'last' AS role, * FROM positions WHERE author_seq = last_seq AND affiliation_seq = 1
),
chosen AS (
  SELECT role, doi, min(cluster_id) AS cluster_id FROM role_rows GROUP BY role, doi HAVING min(cluster_id) IS NOT NULL
),
people AS (
  SELECT r.role, r.doi, r.cluster_id,
    CASE WHEN count(DISTINCT r.gender) = 1 THEN min(r.gender) END AS gender,
    coalesce(list_sort(list(DISTINCT r.organization_enhanced) FILTER (WHERE r.organization_enhanced IS NOT NULL)), []) AS institutions,
    coalesce(list_sort(list(DISTINCT r.country) FILTER (WHERE r.country IS NOT NULL)), []) AS countries
  FROM role_rows r JOIN chosen c ON r.role = c.role AND r.doi = c.doi AND r.cluster_id = c.cluster_id
  GROUP BY r.role, r.doi, r.cluster_id
),
scores AS (
  SELECT pub_set_no1 AS cluster_id, CASE WHEN NOT isnan(p) AND NOT isnan(mcs) AND p * mcs >= 0 THEN 0.54 * sqrt(p * mcs) END AS pseudo_h
  FROM impact_full
)
SELECT a.arxiv_id, a.doi, a.postprint_citations_1styear, a.preprint_date, a.publication_date, a.preprint_citations_1styear,
  f.cluster_id AS first_cluster_id, f.gender AS first_gender, coalesce(f.institutions, []) AS first_institutions,
  coalesce(f.countries, []) AS first_countries, fs.pseudo_h AS first_pseudo_h,
  l.cluster_id AS last_cluster_id, l.gender AS last_gender, coalesce(l.institutions, []) AS last_institutions,
  coalesce(l.countries, []) AS last_countries, ls.pseudo_h AS last_pseudo_h
FROM article_citations a
LEFT JOIN people f ON f.role = 'first' AND f.doi = lower(a.doi)
LEFT JOIN scores fs ON fs.cluster_id = f.cluster_id
LEFT JOIN people l ON l.role = 'last' AND l.doi = lower(a.doi)
LEFT JOIN scores ls ON ls.cluster_id = l.cluster_id
