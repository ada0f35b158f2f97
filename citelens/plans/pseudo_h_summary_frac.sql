-- pseudo_h_summary_frac: reference result in DuckDB SQL over the raw input tables.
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
, ordered AS (
  SELECT pseudo_h, row_number() OVER (ORDER BY pseudo_h) - 1 AS r, count(*) OVER () AS n
  FROM scores_h WHERE pseudo_h IS NOT NULL
),
mid AS (
  SELECT (min(pseudo_h) + max(pseudo_h)) / 2 AS median FROM ordered
  WHERE r = (n - 1) // 2 OR r = n // 2
),
stats AS (
  SELECT CAST(count(pseudo_h) AS BIGINT) AS n, stddev_pop(pseudo_h) AS stddev, 2 * stddev_pop(pseudo_h) AS threshold
  FROM scores_h
)
SELECT stats.n, mid.median, stats.stddev, stats.threshold,
  CAST((SELECT count(*) FROM scores_h WHERE pseudo_h <= stats.threshold) AS BIGINT) AS kept
FROM stats, mid
