-- author_breakdowns: reference result in DuckDB SQL over the raw input tables.
WITH clean_authors AS (
  SELECT DISTINCT doi_code, author_seq, cluster_id, full_name, gender, orcid, affiliation_seq, affiliation_organization_enhanced_seq, organization_enhanced_id, organization_enhanced, country, is_industry, collaboration_type_no FROM authorships
)
SELECT 'gender' AS "column", CAST(gender AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS count FROM clean_authors WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'organization_enhanced' AS "column", CAST(organization_enhanced AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS count FROM clean_authors WHERE organization_enhanced IS NOT NULL GROUP BY organization_enhanced
UNION ALL
SELECT 'country' AS "column", CAST(country AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS count FROM clean_authors WHERE country IS NOT NULL GROUP BY country
UNION ALL
SELECT 'is_industry' AS "column", CAST(is_industry AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS count FROM clean_authors WHERE is_industry IS NOT NULL GROUP BY is_industry
UNION ALL
SELECT 'collaboration_type_no' AS "column", CAST(collaboration_type_no AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS count FROM clean_authors WHERE collaboration_type_no IS NOT NULL GROUP BY collaboration_type_no
