-- impact_frac_column_profile: reference result in DuckDB SQL over the raw input tables.
SELECT 'pub_set_no1' AS "column", 1 AS position, 'bigint' AS type, CAST((SELECT count(pub_set_no1) FROM impact_frac) AS BIGINT) AS non_null
UNION ALL
SELECT 'p' AS "column", 2 AS position, 'double' AS type, CAST((SELECT count(CASE WHEN NOT isnan(p) THEN 1 END) FROM impact_frac) AS BIGINT) AS non_null
UNION ALL
SELECT 'mcs' AS "column", 3 AS position, 'double' AS type, CAST((SELECT count(CASE WHEN NOT isnan(mcs) THEN 1 END) FROM impact_frac) AS BIGINT) AS non_null
