-- Median reimbursement, claims and patients for fraudulent and normal providers.
WITH t AS ({{labelled_exploration}})
SELECT CASE WHEN PotentialFraud = 1 THEN 'Fraudulent' ELSE 'Normal' END AS fraud_label,
       median(mean_reimbursement::DOUBLE) AS mean_reimbursement,
       median(total_claims::DOUBLE) AS total_claims,
       median(unique_patients::DOUBLE) AS unique_patients
FROM t WHERE PotentialFraud IS NOT NULL
GROUP BY PotentialFraud
