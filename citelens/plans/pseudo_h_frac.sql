-- pseudo_h_frac: reference result in DuckDB SQL over the raw input tables.
WITH scores AS (
  SELECT pub_set_no1 AS cluster_id,
    CASE WHEN isnan(p) THEN NULL ELSE p END AS p,
    CASE WHEN isnan(mcs) THEN NULL ELSE mcs END AS mcs
  FROM impact_frac
),
scores_h AS (
  SELECT cluster_id, p, mcs, CASE WHEN p * mcs >= 0 THEN 0.54 * sqrt(p * mcs) END AS pseudo_h
  FROM scores
)
SELECT * FROM scores_h
