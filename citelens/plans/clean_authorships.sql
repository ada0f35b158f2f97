-- clean_authorships: reference result in DuckDB SQL over the raw input tables.
WITH clean_authors AS (
  SELECT DISTINCT doi_code, author_seq, cluster_id, full_name, gender, orcid, affiliation_seq, affiliation_organization_enhanced_seq, organization_enhanced_id, organization_enhanced, country, is_industry, collaboration_type_no FROM authorships
)
SELECT * FROM clean_authors
