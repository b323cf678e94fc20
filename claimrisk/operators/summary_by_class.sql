-- Mean, median and sample std per class and metric, rounded half-even to 2 places.
WITH t AS ({{labelled_exploration}}),
long AS (
    SELECT PotentialFraud AS label, 'mean_reimbursement' AS metric, mean_reimbursement::DOUBLE AS value FROM t WHERE PotentialFraud IS NOT NULL
    UNION ALL SELECT PotentialFraud AS label, 'total_claims' AS metric, total_claims::DOUBLE AS value FROM t WHERE PotentialFraud IS NOT NULL
    UNION ALL SELECT PotentialFraud AS label, 'inpatient_ratio' AS metric, inpatient_ratio::DOUBLE AS value FROM t WHERE PotentialFraud IS NOT NULL
    UNION ALL SELECT PotentialFraud AS label, 'unique_patients' AS metric, unique_patients::DOUBLE AS value FROM t WHERE PotentialFraud IS NOT NULL
)
SELECT label::INTEGER AS label, metric,
       round_even(avg(value) * 100, 0) / 100 AS mean,
       round_even(median(value) * 100, 0) / 100 AS median,
       round_even(stddev_samp(value) * 100, 0) / 100 AS std
FROM long GROUP BY label, metric
