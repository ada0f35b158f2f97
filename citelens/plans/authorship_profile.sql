-- authorship_profile: reference result in DuckDB SQL over the raw input tables.
SELECT 'doi_code' AS "column", 1 AS position, 'string' AS type, CAST((SELECT count(doi_code) FROM authorships) AS BIGINT) AS non_null
UNION ALL
SELECT 'author_seq' AS "column", 2 AS position, 'bigint' AS type, CAST((SELECT count(author_seq) FROM authorships) AS BIGINT) AS non_null
UNION ALL
SELECT 'cluster_id' AS "column", 3 AS position, 'bigint' AS type, CAST((SELECT count(cluster_id) FROM authorships) AS BIGINT) AS non_null
UNION ALL
SELECT 'full_name' AS "column", 4 AS position, 'string' AS type, CAST((SELECT count(full_name) FROM authorships) AS BIGINT) AS non_null
UNION ALL
SELECT 'gender' AS "column", 5 AS position, 'string' AS type, CAST((SELECT count(gender) FROM authorships) AS BIGINT) AS non_null
UNION ALL
SELECT 'orcid' AS "column", 6 AS position, 'string' AS type, CAST((SELECT count(orcid) FROM authorships) AS BIGINT) AS non_null
UNION ALL
SELECT 'affiliation_seq' AS "column", 7 AS position, 'bigint' AS type, CAST((SELECT count(affiliation_seq) FROM authorships) AS BIGINT) AS non_null
UNION ALL
SELECT 'affiliation_organization_enhanced_seq' AS "column", 8 AS position, 'bigint' AS type, CAST((SELECT count(affiliation_organization_enhanced_seq) FROM authorships) AS BIGINT) AS non_null
UNION ALL
SELECT 'organization_enhanced_id' AS "column", 9 AS position, 'bigint' AS type, CAST((SELECT count(organization_enhanced_id) FROM authorships) AS BIGINT) AS non_null
UNION ALL
SELECT 'organization_enhanced' AS "column", 10 AS position, 'string' AS type, CAST((SELECT count(organization_enhanced) FROM authorships) AS BIGINT) AS non_null
UNION ALL
SELECT 'country' AS "column", 11 AS position, 'string' AS type, CAST((SELECT count(country) FROM authorships) AS BIGINT) AS non_null
UNION ALL
SELECT 'is_industry' AS "column", 12 AS position, 'bigint' AS type, CAST((SELECT count(is_industry) FROM authorships) AS BIGINT) AS non_null
UNION ALL
SELECT 'collaboration_type_no' AS "column", 13 AS position, 'bigint' AS type, CAST((SELECT count(collaboration_type_no) FROM authorships) AS BIGINT) AS non_null
