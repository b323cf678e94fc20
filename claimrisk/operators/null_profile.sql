-- Shape and NULL count per column of the labelled feature table.
WITH t AS ({{labelled_provider_features}}),
per AS (
    SELECT 'Provider' AS "column", 1 AS position, (count(*) - count(Provider))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'total_claims' AS "column", 2 AS position, (count(*) - count(total_claims))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'total_reimbursement' AS "column", 3 AS position, (count(*) - count(total_reimbursement))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'mean_reimbursement' AS "column", 4 AS position, (count(*) - count(mean_reimbursement))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'max_reimbursement' AS "column", 5 AS position, (count(*) - count(max_reimbursement))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'total_deductible' AS "column", 6 AS position, (count(*) - count(total_deductible))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'inpatient_claims' AS "column", 7 AS position, (count(*) - count(inpatient_claims))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'unique_patients' AS "column", 8 AS position, (count(*) - count(unique_patients))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'unique_attending_physicians' AS "column", 9 AS position, (count(*) - count(unique_attending_physicians))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'unique_operating_physicians' AS "column", 10 AS position, (count(*) - count(unique_operating_physicians))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'unique_other_physicians' AS "column", 11 AS position, (count(*) - count(unique_other_physicians))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'attending_is_operating_count' AS "column", 12 AS position, (count(*) - count(attending_is_operating_count))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'avg_patient_age' AS "column", 13 AS position, (count(*) - count(avg_patient_age))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'avg_chronic_conditions' AS "column", 14 AS position, (count(*) - count(avg_chronic_conditions))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'avg_length_of_stay' AS "column", 15 AS position, (count(*) - count(avg_length_of_stay))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'outpatient_claims' AS "column", 16 AS position, (count(*) - count(outpatient_claims))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'inpatient_outpatient_ratio' AS "column", 17 AS position, (count(*) - count(inpatient_outpatient_ratio))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'unique_total_physicians' AS "column", 18 AS position, (count(*) - count(unique_total_physicians))::BIGINT AS nulls FROM t
    UNION ALL SELECT 'PotentialFraud' AS "column", 19 AS position, (count(*) - count(PotentialFraud))::BIGINT AS nulls FROM t
)
SELECT "column", position::INTEGER AS position, (SELECT count(*) FROM t)::BIGINT AS rows,
       19::INTEGER AS columns, nulls
FROM per
