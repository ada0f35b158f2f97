-- impact_distribution_frac: reference result in DuckDB SQL over the raw input tables.
WITH scores AS (
  SELECT pub_set_no1 AS cluster_id,
    CASE WHEN isnan(p) THEN NULL ELSE p END AS p,
    CASE WHEN isnan(mcs) THEN NULL ELSE mcs END AS mcs
  FROM impact_frac
),
scores_h AS (
  SELECT cluster_id, p, mcs, CASE WHEN p * mcs >= 0 THEN 0.54 * sqrt(p * mcs) END AS pseudo_h
  FROM scores
),
stats AS (SELECT 2 * stddev_pop(pseudo_h) AS threshold FROM scores_h),
trimmed AS (SELECT s.* FROM scores_h s, stats WHERE s.pseudo_h <= stats.threshold),
vals AS (
  SELECT CAST(x AS DOUBLE) AS x FROM (SELECT pseudo_h AS x FROM trimmed) v WHERE x IS NOT NULL AND NOT isnan(CAST(x AS DOUBLE))
),
span AS (
  SELECT
    CASE WHEN count(*) = 0 THEN 0.0 WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
    CASE WHEN count(*) = 0 THEN 1.0 WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM vals
),
edges AS (
  SELECT CAST(j AS INTEGER) AS j,
    CASE WHEN j = 100 THEN hi ELSE CAST(j AS DOUBLE) * ((hi - lo) / 100) + lo END AS edge
  FROM span, range(0, 101) t(j)
),
assigned AS (
  SELECT CASE WHEN x >= e1.edge AND i1 <> 99 THEN i1 + 1 ELSE i1 END AS bin
  FROM (
    SELECT f.x, CASE WHEN f.x < e0.edge THEN f.i0 - 1 ELSE f.i0 END AS i1
    FROM (
      SELECT x, least(CAST(trunc(((x - lo) / (hi - lo)) * 100) AS INTEGER), 99) AS i0 FROM vals, span
    ) f JOIN edges e0 ON e0.j = f.i0
  ) g JOIN edges e1 ON e1.j = g.i1 + 1
),
counts AS (SELECT bin, count(*) AS n FROM assigned GROUP BY bin)
SELECT lower_e.j AS bin, lower_e.edge AS lower, upper_e.edge AS upper, CAST(coalesce(counts.n, 0) AS BIGINT) AS count
FROM edges lower_e JOIN edges upper_e ON upper_e.j = lower_e.j + 1
LEFT JOIN counts ON counts.bin = lower_e.j
WHERE lower_e.j < 100
