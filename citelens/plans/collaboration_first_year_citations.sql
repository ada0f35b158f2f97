-- collaboration_first_year_citations: reference result in DuckDB SQL over the raw input tables.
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
clean_authors AS (
  SELECT DISTINCT doi_code, author_seq, cluster_id, full_name, gender, orcid, affiliation_seq, affiliation_organization_enhanced_seq, organization_enhanced_id, organization_enhanced, country, is_industry, collaboration_type_no FROM authorships
)
SELECT collaboration_type_no, CAST(count(*) AS BIGINT) AS articles,
  CAST(sum(preprint_citations_1styear) AS BIGINT) AS preprint_total,
  CAST(sum(postprint_citations_1styear) AS BIGINT) AS postprint_total
FROM (SELECT DISTINCT t.collaboration_type_no, c.arxiv_id, c.preprint_citations_1styear, c.postprint_citations_1styear
      FROM article_citations c
      JOIN (SELECT DISTINCT doi_code, collaboration_type_no FROM clean_authors
            WHERE doi_code IS NOT NULL AND collaboration_type_no IS NOT NULL) t ON t.doi_code = c.doi) d
GROUP BY collaboration_type_no
