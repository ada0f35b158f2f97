-- last_authors: reference result in DuckDB SQL over the raw input tables.
WITH clean_authors AS (
  SELECT DISTINCT doi_code, author_seq, cluster_id, full_name, gender, orcid, affiliation_seq, affiliation_organization_enhanced_seq, organization_enhanced_id, organization_enhanced, country, is_industry, collaboration_type_no FROM authorships
),
positions AS (
  SELECT doi_code, max(author_seq) AS last_author_seq_in_article
  FROM clean_authors WHERE doi_code IS NOT NULL AND author_seq IS NOT NULL
  GROUP BY doi_code
),
last_authors AS (
  SELECT c.doi_code, c.author_seq, c.cluster_id, c.full_name, c.gender, c.orcid, c.affiliation_seq, c.affiliation_organization_enhanced_seq, c.organization_enhanced_id, c.organization_enhanced, c.country, c.is_industry, c.collaboration_type_no, p.last_author_seq_in_article
  FROM clean_authors c JOIN positions p ON c.doi_code = p.doi_code
  WHERE c.author_seq = p.last_author_seq_in_article
)
SELECT * FROM last_authors
