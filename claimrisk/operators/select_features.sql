-- A feature is kept unless an earlier feature correlates above 0.85 with it.
WITH c AS ({{correlation_matrix}})
SELECT f.feature, f.position::INTEGER AS position,
       NOT EXISTS (SELECT 1 FROM c WHERE c.feature_b = f.feature AND c.corr > 0.85) AS kept
FROM (VALUES ('total_claims', 1), ('total_reimbursement', 2), ('mean_reimbursement', 3), ('max_reimbursement', 4), ('total_deductible', 5), ('inpatient_claims', 6), ('unique_patients', 7), ('unique_attending_physicians', 8), ('unique_operating_physicians', 9), ('unique_other_physicians', 10), ('attending_is_operating_count', 11), ('avg_patient_age', 12), ('avg_chronic_conditions', 13), ('avg_length_of_stay', 14), ('outpatient_claims', 15), ('inpatient_outpatient_ratio', 16), ('unique_total_physicians', 17), ('inpatient_ratio', 18)) f(feature, position)
