-- authorship_duplicate_rows: reference result in DuckDB SQL over the raw input tables.
SELECT * FROM (
  SELECT doi_code, author_seq, cluster_id, full_name, gender, orcid, affiliation_seq, affiliation_organization_enhanced_seq, organization_enhanced_id, organization_enhanced, country, is_industry, collaboration_type_no, count(*) OVER (PARTITION BY doi_code, author_seq, cluster_id, full_name, gender, orcid, affiliation_seq, affiliation_organization_enhanced_seq, organization_enhanced_id, organization_enhanced, country, is_industry, collaboration_type_no) AS copies FROM authorships
) WHERE copies > 1
