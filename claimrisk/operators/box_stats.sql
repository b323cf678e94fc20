-- Quartiles, whiskers and outlier counts per class and metric.
WITH t AS ({{labelled_exploration}}),
long AS (
    SELECT * FROM (
    SELECT PotentialFraud AS label, 'mean_reimbursement' AS metric, mean_reimbursement::DOUBLE AS value FROM t WHERE PotentialFraud IS NOT NULL
    UNION ALL SELECT PotentialFraud AS label, 'total_claims' AS metric, total_claims::DOUBLE AS value FROM t WHERE PotentialFraud IS NOT NULL
    UNION ALL SELECT PotentialFraud AS label, 'inpatient_ratio' AS metric, inpatient_ratio::DOUBLE AS value FROM t WHERE PotentialFraud IS NOT NULL
    UNION ALL SELECT PotentialFraud AS label, 'unique_patients' AS metric, unique_patients::DOUBLE AS value FROM t WHERE PotentialFraud IS NOT NULL
    ) WHERE value IS NOT NULL
),
q AS (
    SELECT label, metric, count(*)::BIGINT AS n,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM long GROUP BY label, metric
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.label::INTEGER AS label, f.metric, f.n, f.q1, f.median, f.q3,
       min(value) FILTER (WHERE value >= lo) AS lower_whisker,
       max(value) FILTER (WHERE value <= hi) AS upper_whisker,
       count(*) FILTER (WHERE value < lo OR value > hi)::BIGINT AS outliers
FROM f JOIN long ON f.label = long.label AND f.metric = long.metric
GROUP BY f.label, f.metric, f.n, f.q1, f.median, f.q3
