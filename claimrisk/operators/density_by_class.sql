-- Gaussian kernel density of total_claims per class on a 200-point grid.
WITH t AS ({{labelled_exploration}}),
v AS (SELECT PotentialFraud AS label, total_claims::DOUBLE AS x FROM t
      WHERE PotentialFraud IS NOT NULL AND total_claims IS NOT NULL),
p AS (SELECT label, count(*) AS n, stddev_samp(x) AS sd,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr, min(x) AS mn, max(x) AS mx
      FROM v GROUP BY label),
h AS (SELECT *, 1.059 * least(sd, iqr / 1.349) * pow(n::DOUBLE, -0.2) AS h0 FROM p),
hh AS (SELECT label, n, CASE WHEN h0 = 0 THEN sd ELSE h0 END AS h, mn, mx FROM h),
g AS (SELECT label, n, h, i::INTEGER AS grid_index,
             (mn - 3 * h) + i * ((mx + 3 * h) - (mn - 3 * h)) / 199 AS value
      FROM hh, range(200) r(i) WHERE n >= 2 AND h > 0)
SELECT g.label::INTEGER AS label, g.grid_index, g.value,
       sum(exp(-(((g.value - v.x) / g.h) * ((g.value - v.x) / g.h)) / 2) / (g.h * sqrt(2 * pi()))) / g.n AS density
FROM g JOIN v ON g.label = v.label
GROUP BY g.label, g.grid_index, g.value, g.n, g.h
