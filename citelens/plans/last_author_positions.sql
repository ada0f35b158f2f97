-- last_author_positions: reference result in DuckDB SQL over the raw input tables.
WITH clean_authors AS (
  SELECT DISTINCT doi_code, author_seq, cluster_id, full_name, gender, orcid, affiliation_seq, affiliation_organization_enhanced_seq, organization_enhanced_id, organization_enhanced, country, is_industry, collaboration_type_no FROM authorships
),
positions AS (
  SELECT doi_code, max(author_seq) AS last_author_seq_in_article
  FROM clean_authors WHERE doi_code IS NOT NULL AND author_seq IS NOT NULL
  GROUP BY doi_code
)
SELECT * FROM positions
