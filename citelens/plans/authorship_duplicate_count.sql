-- authorship_duplicate_count: reference result in DuckDB SQL over the raw input tables.
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT doi_code, author_seq, cluster_id, full_name, gender, orcid, affiliation_seq, affiliation_organization_enhanced_seq, organization_enhanced_id, organization_enhanced, country, is_industry, collaboration_type_no FROM authorships)) AS BIGINT) AS distinct_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT doi_code, author_seq, cluster_id, full_name, gender, orcid, affiliation_seq, affiliation_organization_enhanced_seq, organization_enhanced_id, organization_enhanced, country, is_industry, collaboration_type_no FROM authorships)) AS BIGINT) AS surplus
FROM authorships
