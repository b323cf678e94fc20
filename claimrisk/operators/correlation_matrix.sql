-- Absolute Pearson correlation of every pair of the 18 exploration features (pairwise-complete rows).
WITH t AS ({{labelled_exploration}}),
pairs AS (
    SELECT 'total_claims' AS feature_a, 'total_reimbursement' AS feature_b, 1 AS position_a, 2 AS position_b, abs(regr_sxy(total_reimbursement::DOUBLE, total_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(total_reimbursement::DOUBLE, total_claims::DOUBLE) * regr_syy(total_reimbursement::DOUBLE, total_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_claims' AS feature_a, 'mean_reimbursement' AS feature_b, 1 AS position_a, 3 AS position_b, abs(regr_sxy(mean_reimbursement::DOUBLE, total_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(mean_reimbursement::DOUBLE, total_claims::DOUBLE) * regr_syy(mean_reimbursement::DOUBLE, total_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_claims' AS feature_a, 'max_reimbursement' AS feature_b, 1 AS position_a, 4 AS position_b, abs(regr_sxy(max_reimbursement::DOUBLE, total_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(max_reimbursement::DOUBLE, total_claims::DOUBLE) * regr_syy(max_reimbursement::DOUBLE, total_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_claims' AS feature_a, 'total_deductible' AS feature_b, 1 AS position_a, 5 AS position_b, abs(regr_sxy(total_deductible::DOUBLE, total_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(total_deductible::DOUBLE, total_claims::DOUBLE) * regr_syy(total_deductible::DOUBLE, total_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_claims' AS feature_a, 'inpatient_claims' AS feature_b, 1 AS position_a, 6 AS position_b, abs(regr_sxy(inpatient_claims::DOUBLE, total_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_claims::DOUBLE, total_claims::DOUBLE) * regr_syy(inpatient_claims::DOUBLE, total_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_claims' AS feature_a, 'unique_patients' AS feature_b, 1 AS position_a, 7 AS position_b, abs(regr_sxy(unique_patients::DOUBLE, total_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_patients::DOUBLE, total_claims::DOUBLE) * regr_syy(unique_patients::DOUBLE, total_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_claims' AS feature_a, 'unique_attending_physicians' AS feature_b, 1 AS position_a, 8 AS position_b, abs(regr_sxy(unique_attending_physicians::DOUBLE, total_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_attending_physicians::DOUBLE, total_claims::DOUBLE) * regr_syy(unique_attending_physicians::DOUBLE, total_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_claims' AS feature_a, 'unique_operating_physicians' AS feature_b, 1 AS position_a, 9 AS position_b, abs(regr_sxy(unique_operating_physicians::DOUBLE, total_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_operating_physicians::DOUBLE, total_claims::DOUBLE) * regr_syy(unique_operating_physicians::DOUBLE, total_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_claims' AS feature_a, 'unique_other_physicians' AS feature_b, 1 AS position_a, 10 AS position_b, abs(regr_sxy(unique_other_physicians::DOUBLE, total_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_other_physicians::DOUBLE, total_claims::DOUBLE) * regr_syy(unique_other_physicians::DOUBLE, total_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_claims' AS feature_a, 'attending_is_operating_count' AS feature_b, 1 AS position_a, 11 AS position_b, abs(regr_sxy(attending_is_operating_count::DOUBLE, total_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(attending_is_operating_count::DOUBLE, total_claims::DOUBLE) * regr_syy(attending_is_operating_count::DOUBLE, total_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_claims' AS feature_a, 'avg_patient_age' AS feature_b, 1 AS position_a, 12 AS position_b, abs(regr_sxy(avg_patient_age::DOUBLE, total_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_patient_age::DOUBLE, total_claims::DOUBLE) * regr_syy(avg_patient_age::DOUBLE, total_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_claims' AS feature_a, 'avg_chronic_conditions' AS feature_b, 1 AS position_a, 13 AS position_b, abs(regr_sxy(avg_chronic_conditions::DOUBLE, total_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_chronic_conditions::DOUBLE, total_claims::DOUBLE) * regr_syy(avg_chronic_conditions::DOUBLE, total_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_claims' AS feature_a, 'avg_length_of_stay' AS feature_b, 1 AS position_a, 14 AS position_b, abs(regr_sxy(avg_length_of_stay::DOUBLE, total_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_length_of_stay::DOUBLE, total_claims::DOUBLE) * regr_syy(avg_length_of_stay::DOUBLE, total_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_claims' AS feature_a, 'outpatient_claims' AS feature_b, 1 AS position_a, 15 AS position_b, abs(regr_sxy(outpatient_claims::DOUBLE, total_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(outpatient_claims::DOUBLE, total_claims::DOUBLE) * regr_syy(outpatient_claims::DOUBLE, total_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_claims' AS feature_a, 'inpatient_outpatient_ratio' AS feature_b, 1 AS position_a, 16 AS position_b, abs(regr_sxy(inpatient_outpatient_ratio::DOUBLE, total_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_outpatient_ratio::DOUBLE, total_claims::DOUBLE) * regr_syy(inpatient_outpatient_ratio::DOUBLE, total_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_claims' AS feature_a, 'unique_total_physicians' AS feature_b, 1 AS position_a, 17 AS position_b, abs(regr_sxy(unique_total_physicians::DOUBLE, total_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_total_physicians::DOUBLE, total_claims::DOUBLE) * regr_syy(unique_total_physicians::DOUBLE, total_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_claims' AS feature_a, 'inpatient_ratio' AS feature_b, 1 AS position_a, 18 AS position_b, abs(regr_sxy(inpatient_ratio::DOUBLE, total_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_ratio::DOUBLE, total_claims::DOUBLE) * regr_syy(inpatient_ratio::DOUBLE, total_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_reimbursement' AS feature_a, 'mean_reimbursement' AS feature_b, 2 AS position_a, 3 AS position_b, abs(regr_sxy(mean_reimbursement::DOUBLE, total_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(mean_reimbursement::DOUBLE, total_reimbursement::DOUBLE) * regr_syy(mean_reimbursement::DOUBLE, total_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_reimbursement' AS feature_a, 'max_reimbursement' AS feature_b, 2 AS position_a, 4 AS position_b, abs(regr_sxy(max_reimbursement::DOUBLE, total_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(max_reimbursement::DOUBLE, total_reimbursement::DOUBLE) * regr_syy(max_reimbursement::DOUBLE, total_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_reimbursement' AS feature_a, 'total_deductible' AS feature_b, 2 AS position_a, 5 AS position_b, abs(regr_sxy(total_deductible::DOUBLE, total_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(total_deductible::DOUBLE, total_reimbursement::DOUBLE) * regr_syy(total_deductible::DOUBLE, total_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_reimbursement' AS feature_a, 'inpatient_claims' AS feature_b, 2 AS position_a, 6 AS position_b, abs(regr_sxy(inpatient_claims::DOUBLE, total_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_claims::DOUBLE, total_reimbursement::DOUBLE) * regr_syy(inpatient_claims::DOUBLE, total_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_reimbursement' AS feature_a, 'unique_patients' AS feature_b, 2 AS position_a, 7 AS position_b, abs(regr_sxy(unique_patients::DOUBLE, total_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_patients::DOUBLE, total_reimbursement::DOUBLE) * regr_syy(unique_patients::DOUBLE, total_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_reimbursement' AS feature_a, 'unique_attending_physicians' AS feature_b, 2 AS position_a, 8 AS position_b, abs(regr_sxy(unique_attending_physicians::DOUBLE, total_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_attending_physicians::DOUBLE, total_reimbursement::DOUBLE) * regr_syy(unique_attending_physicians::DOUBLE, total_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_reimbursement' AS feature_a, 'unique_operating_physicians' AS feature_b, 2 AS position_a, 9 AS position_b, abs(regr_sxy(unique_operating_physicians::DOUBLE, total_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_operating_physicians::DOUBLE, total_reimbursement::DOUBLE) * regr_syy(unique_operating_physicians::DOUBLE, total_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_reimbursement' AS feature_a, 'unique_other_physicians' AS feature_b, 2 AS position_a, 10 AS position_b, abs(regr_sxy(unique_other_physicians::DOUBLE, total_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_other_physicians::DOUBLE, total_reimbursement::DOUBLE) * regr_syy(unique_other_physicians::DOUBLE, total_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_reimbursement' AS feature_a, 'attending_is_operating_count' AS feature_b, 2 AS position_a, 11 AS position_b, abs(regr_sxy(attending_is_operating_count::DOUBLE, total_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(attending_is_operating_count::DOUBLE, total_reimbursement::DOUBLE) * regr_syy(attending_is_operating_count::DOUBLE, total_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_reimbursement' AS feature_a, 'avg_patient_age' AS feature_b, 2 AS position_a, 12 AS position_b, abs(regr_sxy(avg_patient_age::DOUBLE, total_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_patient_age::DOUBLE, total_reimbursement::DOUBLE) * regr_syy(avg_patient_age::DOUBLE, total_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_reimbursement' AS feature_a, 'avg_chronic_conditions' AS feature_b, 2 AS position_a, 13 AS position_b, abs(regr_sxy(avg_chronic_conditions::DOUBLE, total_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_chronic_conditions::DOUBLE, total_reimbursement::DOUBLE) * regr_syy(avg_chronic_conditions::DOUBLE, total_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_reimbursement' AS feature_a, 'avg_length_of_stay' AS feature_b, 2 AS position_a, 14 AS position_b, abs(regr_sxy(avg_length_of_stay::DOUBLE, total_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_length_of_stay::DOUBLE, total_reimbursement::DOUBLE) * regr_syy(avg_length_of_stay::DOUBLE, total_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_reimbursement' AS feature_a, 'outpatient_claims' AS feature_b, 2 AS position_a, 15 AS position_b, abs(regr_sxy(outpatient_claims::DOUBLE, total_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(outpatient_claims::DOUBLE, total_reimbursement::DOUBLE) * regr_syy(outpatient_claims::DOUBLE, total_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_reimbursement' AS feature_a, 'inpatient_outpatient_ratio' AS feature_b, 2 AS position_a, 16 AS position_b, abs(regr_sxy(inpatient_outpatient_ratio::DOUBLE, total_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_outpatient_ratio::DOUBLE, total_reimbursement::DOUBLE) * regr_syy(inpatient_outpatient_ratio::DOUBLE, total_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_reimbursement' AS feature_a, 'unique_total_physicians' AS feature_b, 2 AS position_a, 17 AS position_b, abs(regr_sxy(unique_total_physicians::DOUBLE, total_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_total_physicians::DOUBLE, total_reimbursement::DOUBLE) * regr_syy(unique_total_physicians::DOUBLE, total_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_reimbursement' AS feature_a, 'inpatient_ratio' AS feature_b, 2 AS position_a, 18 AS position_b, abs(regr_sxy(inpatient_ratio::DOUBLE, total_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_ratio::DOUBLE, total_reimbursement::DOUBLE) * regr_syy(inpatient_ratio::DOUBLE, total_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'mean_reimbursement' AS feature_a, 'max_reimbursement' AS feature_b, 3 AS position_a, 4 AS position_b, abs(regr_sxy(max_reimbursement::DOUBLE, mean_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(max_reimbursement::DOUBLE, mean_reimbursement::DOUBLE) * regr_syy(max_reimbursement::DOUBLE, mean_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'mean_reimbursement' AS feature_a, 'total_deductible' AS feature_b, 3 AS position_a, 5 AS position_b, abs(regr_sxy(total_deductible::DOUBLE, mean_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(total_deductible::DOUBLE, mean_reimbursement::DOUBLE) * regr_syy(total_deductible::DOUBLE, mean_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'mean_reimbursement' AS feature_a, 'inpatient_claims' AS feature_b, 3 AS position_a, 6 AS position_b, abs(regr_sxy(inpatient_claims::DOUBLE, mean_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_claims::DOUBLE, mean_reimbursement::DOUBLE) * regr_syy(inpatient_claims::DOUBLE, mean_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'mean_reimbursement' AS feature_a, 'unique_patients' AS feature_b, 3 AS position_a, 7 AS position_b, abs(regr_sxy(unique_patients::DOUBLE, mean_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_patients::DOUBLE, mean_reimbursement::DOUBLE) * regr_syy(unique_patients::DOUBLE, mean_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'mean_reimbursement' AS feature_a, 'unique_attending_physicians' AS feature_b, 3 AS position_a, 8 AS position_b, abs(regr_sxy(unique_attending_physicians::DOUBLE, mean_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_attending_physicians::DOUBLE, mean_reimbursement::DOUBLE) * regr_syy(unique_attending_physicians::DOUBLE, mean_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'mean_reimbursement' AS feature_a, 'unique_operating_physicians' AS feature_b, 3 AS position_a, 9 AS position_b, abs(regr_sxy(unique_operating_physicians::DOUBLE, mean_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_operating_physicians::DOUBLE, mean_reimbursement::DOUBLE) * regr_syy(unique_operating_physicians::DOUBLE, mean_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'mean_reimbursement' AS feature_a, 'unique_other_physicians' AS feature_b, 3 AS position_a, 10 AS position_b, abs(regr_sxy(unique_other_physicians::DOUBLE, mean_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_other_physicians::DOUBLE, mean_reimbursement::DOUBLE) * regr_syy(unique_other_physicians::DOUBLE, mean_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'mean_reimbursement' AS feature_a, 'attending_is_operating_count' AS feature_b, 3 AS position_a, 11 AS position_b, abs(regr_sxy(attending_is_operating_count::DOUBLE, mean_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(attending_is_operating_count::DOUBLE, mean_reimbursement::DOUBLE) * regr_syy(attending_is_operating_count::DOUBLE, mean_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'mean_reimbursement' AS feature_a, 'avg_patient_age' AS feature_b, 3 AS position_a, 12 AS position_b, abs(regr_sxy(avg_patient_age::DOUBLE, mean_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_patient_age::DOUBLE, mean_reimbursement::DOUBLE) * regr_syy(avg_patient_age::DOUBLE, mean_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'mean_reimbursement' AS feature_a, 'avg_chronic_conditions' AS feature_b, 3 AS position_a, 13 AS position_b, abs(regr_sxy(avg_chronic_conditions::DOUBLE, mean_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_chronic_conditions::DOUBLE, mean_reimbursement::DOUBLE) * regr_syy(avg_chronic_conditions::DOUBLE, mean_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'mean_reimbursement' AS feature_a, 'avg_length_of_stay' AS feature_b, 3 AS position_a, 14 AS position_b, abs(regr_sxy(avg_length_of_stay::DOUBLE, mean_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_length_of_stay::DOUBLE, mean_reimbursement::DOUBLE) * regr_syy(avg_length_of_stay::DOUBLE, mean_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'mean_reimbursement' AS feature_a, 'outpatient_claims' AS feature_b, 3 AS position_a, 15 AS position_b, abs(regr_sxy(outpatient_claims::DOUBLE, mean_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(outpatient_claims::DOUBLE, mean_reimbursement::DOUBLE) * regr_syy(outpatient_claims::DOUBLE, mean_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'mean_reimbursement' AS feature_a, 'inpatient_outpatient_ratio' AS feature_b, 3 AS position_a, 16 AS position_b, abs(regr_sxy(inpatient_outpatient_ratio::DOUBLE, mean_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_outpatient_ratio::DOUBLE, mean_reimbursement::DOUBLE) * regr_syy(inpatient_outpatient_ratio::DOUBLE, mean_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'mean_reimbursement' AS feature_a, 'unique_total_physicians' AS feature_b, 3 AS position_a, 17 AS position_b, abs(regr_sxy(unique_total_physicians::DOUBLE, mean_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_total_physicians::DOUBLE, mean_reimbursement::DOUBLE) * regr_syy(unique_total_physicians::DOUBLE, mean_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'mean_reimbursement' AS feature_a, 'inpatient_ratio' AS feature_b, 3 AS position_a, 18 AS position_b, abs(regr_sxy(inpatient_ratio::DOUBLE, mean_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_ratio::DOUBLE, mean_reimbursement::DOUBLE) * regr_syy(inpatient_ratio::DOUBLE, mean_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'max_reimbursement' AS feature_a, 'total_deductible' AS feature_b, 4 AS position_a, 5 AS position_b, abs(regr_sxy(total_deductible::DOUBLE, max_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(total_deductible::DOUBLE, max_reimbursement::DOUBLE) * regr_syy(total_deductible::DOUBLE, max_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'max_reimbursement' AS feature_a, 'inpatient_claims' AS feature_b, 4 AS position_a, 6 AS position_b, abs(regr_sxy(inpatient_claims::DOUBLE, max_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_claims::DOUBLE, max_reimbursement::DOUBLE) * regr_syy(inpatient_claims::DOUBLE, max_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'max_reimbursement' AS feature_a, 'unique_patients' AS feature_b, 4 AS position_a, 7 AS position_b, abs(regr_sxy(unique_patients::DOUBLE, max_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_patients::DOUBLE, max_reimbursement::DOUBLE) * regr_syy(unique_patients::DOUBLE, max_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'max_reimbursement' AS feature_a, 'unique_attending_physicians' AS feature_b, 4 AS position_a, 8 AS position_b, abs(regr_sxy(unique_attending_physicians::DOUBLE, max_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_attending_physicians::DOUBLE, max_reimbursement::DOUBLE) * regr_syy(unique_attending_physicians::DOUBLE, max_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'max_reimbursement' AS feature_a, 'unique_operating_physicians' AS feature_b, 4 AS position_a, 9 AS position_b, abs(regr_sxy(unique_operating_physicians::DOUBLE, max_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_operating_physicians::DOUBLE, max_reimbursement::DOUBLE) * regr_syy(unique_operating_physicians::DOUBLE, max_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'max_reimbursement' AS feature_a, 'unique_other_physicians' AS feature_b, 4 AS position_a, 10 AS position_b, abs(regr_sxy(unique_other_physicians::DOUBLE, max_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_other_physicians::DOUBLE, max_reimbursement::DOUBLE) * regr_syy(unique_other_physicians::DOUBLE, max_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'max_reimbursement' AS feature_a, 'attending_is_operating_count' AS feature_b, 4 AS position_a, 11 AS position_b, abs(regr_sxy(attending_is_operating_count::DOUBLE, max_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(attending_is_operating_count::DOUBLE, max_reimbursement::DOUBLE) * regr_syy(attending_is_operating_count::DOUBLE, max_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'max_reimbursement' AS feature_a, 'avg_patient_age' AS feature_b, 4 AS position_a, 12 AS position_b, abs(regr_sxy(avg_patient_age::DOUBLE, max_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_patient_age::DOUBLE, max_reimbursement::DOUBLE) * regr_syy(avg_patient_age::DOUBLE, max_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'max_reimbursement' AS feature_a, 'avg_chronic_conditions' AS feature_b, 4 AS position_a, 13 AS position_b, abs(regr_sxy(avg_chronic_conditions::DOUBLE, max_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_chronic_conditions::DOUBLE, max_reimbursement::DOUBLE) * regr_syy(avg_chronic_conditions::DOUBLE, max_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'max_reimbursement' AS feature_a, 'avg_length_of_stay' AS feature_b, 4 AS position_a, 14 AS position_b, abs(regr_sxy(avg_length_of_stay::DOUBLE, max_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_length_of_stay::DOUBLE, max_reimbursement::DOUBLE) * regr_syy(avg_length_of_stay::DOUBLE, max_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'max_reimbursement' AS feature_a, 'outpatient_claims' AS feature_b, 4 AS position_a, 15 AS position_b, abs(regr_sxy(outpatient_claims::DOUBLE, max_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(outpatient_claims::DOUBLE, max_reimbursement::DOUBLE) * regr_syy(outpatient_claims::DOUBLE, max_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'max_reimbursement' AS feature_a, 'inpatient_outpatient_ratio' AS feature_b, 4 AS position_a, 16 AS position_b, abs(regr_sxy(inpatient_outpatient_ratio::DOUBLE, max_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_outpatient_ratio::DOUBLE, max_reimbursement::DOUBLE) * regr_syy(inpatient_outpatient_ratio::DOUBLE, max_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'max_reimbursement' AS feature_a, 'unique_total_physicians' AS feature_b, 4 AS position_a, 17 AS position_b, abs(regr_sxy(unique_total_physicians::DOUBLE, max_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_total_physicians::DOUBLE, max_reimbursement::DOUBLE) * regr_syy(unique_total_physicians::DOUBLE, max_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'max_reimbursement' AS feature_a, 'inpatient_ratio' AS feature_b, 4 AS position_a, 18 AS position_b, abs(regr_sxy(inpatient_ratio::DOUBLE, max_reimbursement::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_ratio::DOUBLE, max_reimbursement::DOUBLE) * regr_syy(inpatient_ratio::DOUBLE, max_reimbursement::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_deductible' AS feature_a, 'inpatient_claims' AS feature_b, 5 AS position_a, 6 AS position_b, abs(regr_sxy(inpatient_claims::DOUBLE, total_deductible::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_claims::DOUBLE, total_deductible::DOUBLE) * regr_syy(inpatient_claims::DOUBLE, total_deductible::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_deductible' AS feature_a, 'unique_patients' AS feature_b, 5 AS position_a, 7 AS position_b, abs(regr_sxy(unique_patients::DOUBLE, total_deductible::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_patients::DOUBLE, total_deductible::DOUBLE) * regr_syy(unique_patients::DOUBLE, total_deductible::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_deductible' AS feature_a, 'unique_attending_physicians' AS feature_b, 5 AS position_a, 8 AS position_b, abs(regr_sxy(unique_attending_physicians::DOUBLE, total_deductible::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_attending_physicians::DOUBLE, total_deductible::DOUBLE) * regr_syy(unique_attending_physicians::DOUBLE, total_deductible::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_deductible' AS feature_a, 'unique_operating_physicians' AS feature_b, 5 AS position_a, 9 AS position_b, abs(regr_sxy(unique_operating_physicians::DOUBLE, total_deductible::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_operating_physicians::DOUBLE, total_deductible::DOUBLE) * regr_syy(unique_operating_physicians::DOUBLE, total_deductible::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_deductible' AS feature_a, 'unique_other_physicians' AS feature_b, 5 AS position_a, 10 AS position_b, abs(regr_sxy(unique_other_physicians::DOUBLE, total_deductible::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_other_physicians::DOUBLE, total_deductible::DOUBLE) * regr_syy(unique_other_physicians::DOUBLE, total_deductible::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_deductible' AS feature_a, 'attending_is_operating_count' AS feature_b, 5 AS position_a, 11 AS position_b, abs(regr_sxy(attending_is_operating_count::DOUBLE, total_deductible::DOUBLE) / NULLIF(sqrt(regr_sxx(attending_is_operating_count::DOUBLE, total_deductible::DOUBLE) * regr_syy(attending_is_operating_count::DOUBLE, total_deductible::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_deductible' AS feature_a, 'avg_patient_age' AS feature_b, 5 AS position_a, 12 AS position_b, abs(regr_sxy(avg_patient_age::DOUBLE, total_deductible::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_patient_age::DOUBLE, total_deductible::DOUBLE) * regr_syy(avg_patient_age::DOUBLE, total_deductible::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_deductible' AS feature_a, 'avg_chronic_conditions' AS feature_b, 5 AS position_a, 13 AS position_b, abs(regr_sxy(avg_chronic_conditions::DOUBLE, total_deductible::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_chronic_conditions::DOUBLE, total_deductible::DOUBLE) * regr_syy(avg_chronic_conditions::DOUBLE, total_deductible::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_deductible' AS feature_a, 'avg_length_of_stay' AS feature_b, 5 AS position_a, 14 AS position_b, abs(regr_sxy(avg_length_of_stay::DOUBLE, total_deductible::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_length_of_stay::DOUBLE, total_deductible::DOUBLE) * regr_syy(avg_length_of_stay::DOUBLE, total_deductible::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_deductible' AS feature_a, 'outpatient_claims' AS feature_b, 5 AS position_a, 15 AS position_b, abs(regr_sxy(outpatient_claims::DOUBLE, total_deductible::DOUBLE) / NULLIF(sqrt(regr_sxx(outpatient_claims::DOUBLE, total_deductible::DOUBLE) * regr_syy(outpatient_claims::DOUBLE, total_deductible::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_deductible' AS feature_a, 'inpatient_outpatient_ratio' AS feature_b, 5 AS position_a, 16 AS position_b, abs(regr_sxy(inpatient_outpatient_ratio::DOUBLE, total_deductible::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_outpatient_ratio::DOUBLE, total_deductible::DOUBLE) * regr_syy(inpatient_outpatient_ratio::DOUBLE, total_deductible::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_deductible' AS feature_a, 'unique_total_physicians' AS feature_b, 5 AS position_a, 17 AS position_b, abs(regr_sxy(unique_total_physicians::DOUBLE, total_deductible::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_total_physicians::DOUBLE, total_deductible::DOUBLE) * regr_syy(unique_total_physicians::DOUBLE, total_deductible::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'total_deductible' AS feature_a, 'inpatient_ratio' AS feature_b, 5 AS position_a, 18 AS position_b, abs(regr_sxy(inpatient_ratio::DOUBLE, total_deductible::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_ratio::DOUBLE, total_deductible::DOUBLE) * regr_syy(inpatient_ratio::DOUBLE, total_deductible::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'inpatient_claims' AS feature_a, 'unique_patients' AS feature_b, 6 AS position_a, 7 AS position_b, abs(regr_sxy(unique_patients::DOUBLE, inpatient_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_patients::DOUBLE, inpatient_claims::DOUBLE) * regr_syy(unique_patients::DOUBLE, inpatient_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'inpatient_claims' AS feature_a, 'unique_attending_physicians' AS feature_b, 6 AS position_a, 8 AS position_b, abs(regr_sxy(unique_attending_physicians::DOUBLE, inpatient_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_attending_physicians::DOUBLE, inpatient_claims::DOUBLE) * regr_syy(unique_attending_physicians::DOUBLE, inpatient_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'inpatient_claims' AS feature_a, 'unique_operating_physicians' AS feature_b, 6 AS position_a, 9 AS position_b, abs(regr_sxy(unique_operating_physicians::DOUBLE, inpatient_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_operating_physicians::DOUBLE, inpatient_claims::DOUBLE) * regr_syy(unique_operating_physicians::DOUBLE, inpatient_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'inpatient_claims' AS feature_a, 'unique_other_physicians' AS feature_b, 6 AS position_a, 10 AS position_b, abs(regr_sxy(unique_other_physicians::DOUBLE, inpatient_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_other_physicians::DOUBLE, inpatient_claims::DOUBLE) * regr_syy(unique_other_physicians::DOUBLE, inpatient_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'inpatient_claims' AS feature_a, 'attending_is_operating_count' AS feature_b, 6 AS position_a, 11 AS position_b, abs(regr_sxy(attending_is_operating_count::DOUBLE, inpatient_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(attending_is_operating_count::DOUBLE, inpatient_claims::DOUBLE) * regr_syy(attending_is_operating_count::DOUBLE, inpatient_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'inpatient_claims' AS feature_a, 'avg_patient_age' AS feature_b, 6 AS position_a, 12 AS position_b, abs(regr_sxy(avg_patient_age::DOUBLE, inpatient_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_patient_age::DOUBLE, inpatient_claims::DOUBLE) * regr_syy(avg_patient_age::DOUBLE, inpatient_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'inpatient_claims' AS feature_a, 'avg_chronic_conditions' AS feature_b, 6 AS position_a, 13 AS position_b, abs(regr_sxy(avg_chronic_conditions::DOUBLE, inpatient_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_chronic_conditions::DOUBLE, inpatient_claims::DOUBLE) * regr_syy(avg_chronic_conditions::DOUBLE, inpatient_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'inpatient_claims' AS feature_a, 'avg_length_of_stay' AS feature_b, 6 AS position_a, 14 AS position_b, abs(regr_sxy(avg_length_of_stay::DOUBLE, inpatient_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_length_of_stay::DOUBLE, inpatient_claims::DOUBLE) * regr_syy(avg_length_of_stay::DOUBLE, inpatient_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'inpatient_claims' AS feature_a, 'outpatient_claims' AS feature_b, 6 AS position_a, 15 AS position_b, abs(regr_sxy(outpatient_claims::DOUBLE, inpatient_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(outpatient_claims::DOUBLE, inpatient_claims::DOUBLE) * regr_syy(outpatient_claims::DOUBLE, inpatient_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'inpatient_claims' AS feature_a, 'inpatient_outpatient_ratio' AS feature_b, 6 AS position_a, 16 AS position_b, abs(regr_sxy(inpatient_outpatient_ratio::DOUBLE, inpatient_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_outpatient_ratio::DOUBLE, inpatient_claims::DOUBLE) * regr_syy(inpatient_outpatient_ratio::DOUBLE, inpatient_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'inpatient_claims' AS feature_a, 'unique_total_physicians' AS feature_b, 6 AS position_a, 17 AS position_b, abs(regr_sxy(unique_total_physicians::DOUBLE, inpatient_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_total_physicians::DOUBLE, inpatient_claims::DOUBLE) * regr_syy(unique_total_physicians::DOUBLE, inpatient_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'inpatient_claims' AS feature_a, 'inpatient_ratio' AS feature_b, 6 AS position_a, 18 AS position_b, abs(regr_sxy(inpatient_ratio::DOUBLE, inpatient_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_ratio::DOUBLE, inpatient_claims::DOUBLE) * regr_syy(inpatient_ratio::DOUBLE, inpatient_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_patients' AS feature_a, 'unique_attending_physicians' AS feature_b, 7 AS position_a, 8 AS position_b, abs(regr_sxy(unique_attending_physicians::DOUBLE, unique_patients::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_attending_physicians::DOUBLE, unique_patients::DOUBLE) * regr_syy(unique_attending_physicians::DOUBLE, unique_patients::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_patients' AS feature_a, 'unique_operating_physicians' AS feature_b, 7 AS position_a, 9 AS position_b, abs(regr_sxy(unique_operating_physicians::DOUBLE, unique_patients::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_operating_physicians::DOUBLE, unique_patients::DOUBLE) * regr_syy(unique_operating_physicians::DOUBLE, unique_patients::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_patients' AS feature_a, 'unique_other_physicians' AS feature_b, 7 AS position_a, 10 AS position_b, abs(regr_sxy(unique_other_physicians::DOUBLE, unique_patients::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_other_physicians::DOUBLE, unique_patients::DOUBLE) * regr_syy(unique_other_physicians::DOUBLE, unique_patients::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_patients' AS feature_a, 'attending_is_operating_count' AS feature_b, 7 AS position_a, 11 AS position_b, abs(regr_sxy(attending_is_operating_count::DOUBLE, unique_patients::DOUBLE) / NULLIF(sqrt(regr_sxx(attending_is_operating_count::DOUBLE, unique_patients::DOUBLE) * regr_syy(attending_is_operating_count::DOUBLE, unique_patients::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_patients' AS feature_a, 'avg_patient_age' AS feature_b, 7 AS position_a, 12 AS position_b, abs(regr_sxy(avg_patient_age::DOUBLE, unique_patients::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_patient_age::DOUBLE, unique_patients::DOUBLE) * regr_syy(avg_patient_age::DOUBLE, unique_patients::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_patients' AS feature_a, 'avg_chronic_conditions' AS feature_b, 7 AS position_a, 13 AS position_b, abs(regr_sxy(avg_chronic_conditions::DOUBLE, unique_patients::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_chronic_conditions::DOUBLE, unique_patients::DOUBLE) * regr_syy(avg_chronic_conditions::DOUBLE, unique_patients::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_patients' AS feature_a, 'avg_length_of_stay' AS feature_b, 7 AS position_a, 14 AS position_b, abs(regr_sxy(avg_length_of_stay::DOUBLE, unique_patients::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_length_of_stay::DOUBLE, unique_patients::DOUBLE) * regr_syy(avg_length_of_stay::DOUBLE, unique_patients::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_patients' AS feature_a, 'outpatient_claims' AS feature_b, 7 AS position_a, 15 AS position_b, abs(regr_sxy(outpatient_claims::DOUBLE, unique_patients::DOUBLE) / NULLIF(sqrt(regr_sxx(outpatient_claims::DOUBLE, unique_patients::DOUBLE) * regr_syy(outpatient_claims::DOUBLE, unique_patients::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_patients' AS feature_a, 'inpatient_outpatient_ratio' AS feature_b, 7 AS position_a, 16 AS position_b, abs(regr_sxy(inpatient_outpatient_ratio::DOUBLE, unique_patients::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_outpatient_ratio::DOUBLE, unique_patients::DOUBLE) * regr_syy(inpatient_outpatient_ratio::DOUBLE, unique_patients::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_patients' AS feature_a, 'unique_total_physicians' AS feature_b, 7 AS position_a, 17 AS position_b, abs(regr_sxy(unique_total_physicians::DOUBLE, unique_patients::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_total_physicians::DOUBLE, unique_patients::DOUBLE) * regr_syy(unique_total_physicians::DOUBLE, unique_patients::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_patients' AS feature_a, 'inpatient_ratio' AS feature_b, 7 AS position_a, 18 AS position_b, abs(regr_sxy(inpatient_ratio::DOUBLE, unique_patients::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_ratio::DOUBLE, unique_patients::DOUBLE) * regr_syy(inpatient_ratio::DOUBLE, unique_patients::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_attending_physicians' AS feature_a, 'unique_operating_physicians' AS feature_b, 8 AS position_a, 9 AS position_b, abs(regr_sxy(unique_operating_physicians::DOUBLE, unique_attending_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_operating_physicians::DOUBLE, unique_attending_physicians::DOUBLE) * regr_syy(unique_operating_physicians::DOUBLE, unique_attending_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_attending_physicians' AS feature_a, 'unique_other_physicians' AS feature_b, 8 AS position_a, 10 AS position_b, abs(regr_sxy(unique_other_physicians::DOUBLE, unique_attending_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_other_physicians::DOUBLE, unique_attending_physicians::DOUBLE) * regr_syy(unique_other_physicians::DOUBLE, unique_attending_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_attending_physicians' AS feature_a, 'attending_is_operating_count' AS feature_b, 8 AS position_a, 11 AS position_b, abs(regr_sxy(attending_is_operating_count::DOUBLE, unique_attending_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(attending_is_operating_count::DOUBLE, unique_attending_physicians::DOUBLE) * regr_syy(attending_is_operating_count::DOUBLE, unique_attending_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_attending_physicians' AS feature_a, 'avg_patient_age' AS feature_b, 8 AS position_a, 12 AS position_b, abs(regr_sxy(avg_patient_age::DOUBLE, unique_attending_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_patient_age::DOUBLE, unique_attending_physicians::DOUBLE) * regr_syy(avg_patient_age::DOUBLE, unique_attending_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_attending_physicians' AS feature_a, 'avg_chronic_conditions' AS feature_b, 8 AS position_a, 13 AS position_b, abs(regr_sxy(avg_chronic_conditions::DOUBLE, unique_attending_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_chronic_conditions::DOUBLE, unique_attending_physicians::DOUBLE) * regr_syy(avg_chronic_conditions::DOUBLE, unique_attending_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_attending_physicians' AS feature_a, 'avg_length_of_stay' AS feature_b, 8 AS position_a, 14 AS position_b, abs(regr_sxy(avg_length_of_stay::DOUBLE, unique_attending_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_length_of_stay::DOUBLE, unique_attending_physicians::DOUBLE) * regr_syy(avg_length_of_stay::DOUBLE, unique_attending_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_attending_physicians' AS feature_a, 'outpatient_claims' AS feature_b, 8 AS position_a, 15 AS position_b, abs(regr_sxy(outpatient_claims::DOUBLE, unique_attending_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(outpatient_claims::DOUBLE, unique_attending_physicians::DOUBLE) * regr_syy(outpatient_claims::DOUBLE, unique_attending_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_attending_physicians' AS feature_a, 'inpatient_outpatient_ratio' AS feature_b, 8 AS position_a, 16 AS position_b, abs(regr_sxy(inpatient_outpatient_ratio::DOUBLE, unique_attending_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_outpatient_ratio::DOUBLE, unique_attending_physicians::DOUBLE) * regr_syy(inpatient_outpatient_ratio::DOUBLE, unique_attending_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_attending_physicians' AS feature_a, 'unique_total_physicians' AS feature_b, 8 AS position_a, 17 AS position_b, abs(regr_sxy(unique_total_physicians::DOUBLE, unique_attending_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_total_physicians::DOUBLE, unique_attending_physicians::DOUBLE) * regr_syy(unique_total_physicians::DOUBLE, unique_attending_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_attending_physicians' AS feature_a, 'inpatient_ratio' AS feature_b, 8 AS position_a, 18 AS position_b, abs(regr_sxy(inpatient_ratio::DOUBLE, unique_attending_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_ratio::DOUBLE, unique_attending_physicians::DOUBLE) * regr_syy(inpatient_ratio::DOUBLE, unique_attending_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_operating_physicians' AS feature_a, 'unique_other_physicians' AS feature_b, 9 AS position_a, 10 AS position_b, abs(regr_sxy(unique_other_physicians::DOUBLE, unique_operating_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_other_physicians::DOUBLE, unique_operating_physicians::DOUBLE) * regr_syy(unique_other_physicians::DOUBLE, unique_operating_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_operating_physicians' AS feature_a, 'attending_is_operating_count' AS feature_b, 9 AS position_a, 11 AS position_b, abs(regr_sxy(attending_is_operating_count::DOUBLE, unique_operating_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(attending_is_operating_count::DOUBLE, unique_operating_physicians::DOUBLE) * regr_syy(attending_is_operating_count::DOUBLE, unique_operating_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_operating_physicians' AS feature_a, 'avg_patient_age' AS feature_b, 9 AS position_a, 12 AS position_b, abs(regr_sxy(avg_patient_age::DOUBLE, unique_operating_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_patient_age::DOUBLE, unique_operating_physicians::DOUBLE) * regr_syy(avg_patient_age::DOUBLE, unique_operating_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_operating_physicians' AS feature_a, 'avg_chronic_conditions' AS feature_b, 9 AS position_a, 13 AS position_b, abs(regr_sxy(avg_chronic_conditions::DOUBLE, unique_operating_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_chronic_conditions::DOUBLE, unique_operating_physicians::DOUBLE) * regr_syy(avg_chronic_conditions::DOUBLE, unique_operating_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_operating_physicians' AS feature_a, 'avg_length_of_stay' AS feature_b, 9 AS position_a, 14 AS position_b, abs(regr_sxy(avg_length_of_stay::DOUBLE, unique_operating_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_length_of_stay::DOUBLE, unique_operating_physicians::DOUBLE) * regr_syy(avg_length_of_stay::DOUBLE, unique_operating_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_operating_physicians' AS feature_a, 'outpatient_claims' AS feature_b, 9 AS position_a, 15 AS position_b, abs(regr_sxy(outpatient_claims::DOUBLE, unique_operating_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(outpatient_claims::DOUBLE, unique_operating_physicians::DOUBLE) * regr_syy(outpatient_claims::DOUBLE, unique_operating_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_operating_physicians' AS feature_a, 'inpatient_outpatient_ratio' AS feature_b, 9 AS position_a, 16 AS position_b, abs(regr_sxy(inpatient_outpatient_ratio::DOUBLE, unique_operating_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_outpatient_ratio::DOUBLE, unique_operating_physicians::DOUBLE) * regr_syy(inpatient_outpatient_ratio::DOUBLE, unique_operating_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_operating_physicians' AS feature_a, 'unique_total_physicians' AS feature_b, 9 AS position_a, 17 AS position_b, abs(regr_sxy(unique_total_physicians::DOUBLE, unique_operating_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_total_physicians::DOUBLE, unique_operating_physicians::DOUBLE) * regr_syy(unique_total_physicians::DOUBLE, unique_operating_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_operating_physicians' AS feature_a, 'inpatient_ratio' AS feature_b, 9 AS position_a, 18 AS position_b, abs(regr_sxy(inpatient_ratio::DOUBLE, unique_operating_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_ratio::DOUBLE, unique_operating_physicians::DOUBLE) * regr_syy(inpatient_ratio::DOUBLE, unique_operating_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_other_physicians' AS feature_a, 'attending_is_operating_count' AS feature_b, 10 AS position_a, 11 AS position_b, abs(regr_sxy(attending_is_operating_count::DOUBLE, unique_other_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(attending_is_operating_count::DOUBLE, unique_other_physicians::DOUBLE) * regr_syy(attending_is_operating_count::DOUBLE, unique_other_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_other_physicians' AS feature_a, 'avg_patient_age' AS feature_b, 10 AS position_a, 12 AS position_b, abs(regr_sxy(avg_patient_age::DOUBLE, unique_other_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_patient_age::DOUBLE, unique_other_physicians::DOUBLE) * regr_syy(avg_patient_age::DOUBLE, unique_other_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_other_physicians' AS feature_a, 'avg_chronic_conditions' AS feature_b, 10 AS position_a, 13 AS position_b, abs(regr_sxy(avg_chronic_conditions::DOUBLE, unique_other_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_chronic_conditions::DOUBLE, unique_other_physicians::DOUBLE) * regr_syy(avg_chronic_conditions::DOUBLE, unique_other_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_other_physicians' AS feature_a, 'avg_length_of_stay' AS feature_b, 10 AS position_a, 14 AS position_b, abs(regr_sxy(avg_length_of_stay::DOUBLE, unique_other_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_length_of_stay::DOUBLE, unique_other_physicians::DOUBLE) * regr_syy(avg_length_of_stay::DOUBLE, unique_other_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_other_physicians' AS feature_a, 'outpatient_claims' AS feature_b, 10 AS position_a, 15 AS position_b, abs(regr_sxy(outpatient_claims::DOUBLE, unique_other_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(outpatient_claims::DOUBLE, unique_other_physicians::DOUBLE) * regr_syy(outpatient_claims::DOUBLE, unique_other_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_other_physicians' AS feature_a, 'inpatient_outpatient_ratio' AS feature_b, 10 AS position_a, 16 AS position_b, abs(regr_sxy(inpatient_outpatient_ratio::DOUBLE, unique_other_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_outpatient_ratio::DOUBLE, unique_other_physicians::DOUBLE) * regr_syy(inpatient_outpatient_ratio::DOUBLE, unique_other_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_other_physicians' AS feature_a, 'unique_total_physicians' AS feature_b, 10 AS position_a, 17 AS position_b, abs(regr_sxy(unique_total_physicians::DOUBLE, unique_other_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_total_physicians::DOUBLE, unique_other_physicians::DOUBLE) * regr_syy(unique_total_physicians::DOUBLE, unique_other_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_other_physicians' AS feature_a, 'inpatient_ratio' AS feature_b, 10 AS position_a, 18 AS position_b, abs(regr_sxy(inpatient_ratio::DOUBLE, unique_other_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_ratio::DOUBLE, unique_other_physicians::DOUBLE) * regr_syy(inpatient_ratio::DOUBLE, unique_other_physicians::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'attending_is_operating_count' AS feature_a, 'avg_patient_age' AS feature_b, 11 AS position_a, 12 AS position_b, abs(regr_sxy(avg_patient_age::DOUBLE, attending_is_operating_count::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_patient_age::DOUBLE, attending_is_operating_count::DOUBLE) * regr_syy(avg_patient_age::DOUBLE, attending_is_operating_count::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'attending_is_operating_count' AS feature_a, 'avg_chronic_conditions' AS feature_b, 11 AS position_a, 13 AS position_b, abs(regr_sxy(avg_chronic_conditions::DOUBLE, attending_is_operating_count::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_chronic_conditions::DOUBLE, attending_is_operating_count::DOUBLE) * regr_syy(avg_chronic_conditions::DOUBLE, attending_is_operating_count::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'attending_is_operating_count' AS feature_a, 'avg_length_of_stay' AS feature_b, 11 AS position_a, 14 AS position_b, abs(regr_sxy(avg_length_of_stay::DOUBLE, attending_is_operating_count::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_length_of_stay::DOUBLE, attending_is_operating_count::DOUBLE) * regr_syy(avg_length_of_stay::DOUBLE, attending_is_operating_count::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'attending_is_operating_count' AS feature_a, 'outpatient_claims' AS feature_b, 11 AS position_a, 15 AS position_b, abs(regr_sxy(outpatient_claims::DOUBLE, attending_is_operating_count::DOUBLE) / NULLIF(sqrt(regr_sxx(outpatient_claims::DOUBLE, attending_is_operating_count::DOUBLE) * regr_syy(outpatient_claims::DOUBLE, attending_is_operating_count::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'attending_is_operating_count' AS feature_a, 'inpatient_outpatient_ratio' AS feature_b, 11 AS position_a, 16 AS position_b, abs(regr_sxy(inpatient_outpatient_ratio::DOUBLE, attending_is_operating_count::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_outpatient_ratio::DOUBLE, attending_is_operating_count::DOUBLE) * regr_syy(inpatient_outpatient_ratio::DOUBLE, attending_is_operating_count::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'attending_is_operating_count' AS feature_a, 'unique_total_physicians' AS feature_b, 11 AS position_a, 17 AS position_b, abs(regr_sxy(unique_total_physicians::DOUBLE, attending_is_operating_count::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_total_physicians::DOUBLE, attending_is_operating_count::DOUBLE) * regr_syy(unique_total_physicians::DOUBLE, attending_is_operating_count::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'attending_is_operating_count' AS feature_a, 'inpatient_ratio' AS feature_b, 11 AS position_a, 18 AS position_b, abs(regr_sxy(inpatient_ratio::DOUBLE, attending_is_operating_count::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_ratio::DOUBLE, attending_is_operating_count::DOUBLE) * regr_syy(inpatient_ratio::DOUBLE, attending_is_operating_count::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'avg_patient_age' AS feature_a, 'avg_chronic_conditions' AS feature_b, 12 AS position_a, 13 AS position_b, abs(regr_sxy(avg_chronic_conditions::DOUBLE, avg_patient_age::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_chronic_conditions::DOUBLE, avg_patient_age::DOUBLE) * regr_syy(avg_chronic_conditions::DOUBLE, avg_patient_age::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'avg_patient_age' AS feature_a, 'avg_length_of_stay' AS feature_b, 12 AS position_a, 14 AS position_b, abs(regr_sxy(avg_length_of_stay::DOUBLE, avg_patient_age::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_length_of_stay::DOUBLE, avg_patient_age::DOUBLE) * regr_syy(avg_length_of_stay::DOUBLE, avg_patient_age::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'avg_patient_age' AS feature_a, 'outpatient_claims' AS feature_b, 12 AS position_a, 15 AS position_b, abs(regr_sxy(outpatient_claims::DOUBLE, avg_patient_age::DOUBLE) / NULLIF(sqrt(regr_sxx(outpatient_claims::DOUBLE, avg_patient_age::DOUBLE) * regr_syy(outpatient_claims::DOUBLE, avg_patient_age::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'avg_patient_age' AS feature_a, 'inpatient_outpatient_ratio' AS feature_b, 12 AS position_a, 16 AS position_b, abs(regr_sxy(inpatient_outpatient_ratio::DOUBLE, avg_patient_age::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_outpatient_ratio::DOUBLE, avg_patient_age::DOUBLE) * regr_syy(inpatient_outpatient_ratio::DOUBLE, avg_patient_age::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'avg_patient_age' AS feature_a, 'unique_total_physicians' AS feature_b, 12 AS position_a, 17 AS position_b, abs(regr_sxy(unique_total_physicians::DOUBLE, avg_patient_age::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_total_physicians::DOUBLE, avg_patient_age::DOUBLE) * regr_syy(unique_total_physicians::DOUBLE, avg_patient_age::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'avg_patient_age' AS feature_a, 'inpatient_ratio' AS feature_b, 12 AS position_a, 18 AS position_b, abs(regr_sxy(inpatient_ratio::DOUBLE, avg_patient_age::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_ratio::DOUBLE, avg_patient_age::DOUBLE) * regr_syy(inpatient_ratio::DOUBLE, avg_patient_age::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'avg_chronic_conditions' AS feature_a, 'avg_length_of_stay' AS feature_b, 13 AS position_a, 14 AS position_b, abs(regr_sxy(avg_length_of_stay::DOUBLE, avg_chronic_conditions::DOUBLE) / NULLIF(sqrt(regr_sxx(avg_length_of_stay::DOUBLE, avg_chronic_conditions::DOUBLE) * regr_syy(avg_length_of_stay::DOUBLE, avg_chronic_conditions::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'avg_chronic_conditions' AS feature_a, 'outpatient_claims' AS feature_b, 13 AS position_a, 15 AS position_b, abs(regr_sxy(outpatient_claims::DOUBLE, avg_chronic_conditions::DOUBLE) / NULLIF(sqrt(regr_sxx(outpatient_claims::DOUBLE, avg_chronic_conditions::DOUBLE) * regr_syy(outpatient_claims::DOUBLE, avg_chronic_conditions::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'avg_chronic_conditions' AS feature_a, 'inpatient_outpatient_ratio' AS feature_b, 13 AS position_a, 16 AS position_b, abs(regr_sxy(inpatient_outpatient_ratio::DOUBLE, avg_chronic_conditions::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_outpatient_ratio::DOUBLE, avg_chronic_conditions::DOUBLE) * regr_syy(inpatient_outpatient_ratio::DOUBLE, avg_chronic_conditions::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'avg_chronic_conditions' AS feature_a, 'unique_total_physicians' AS feature_b, 13 AS position_a, 17 AS position_b, abs(regr_sxy(unique_total_physicians::DOUBLE, avg_chronic_conditions::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_total_physicians::DOUBLE, avg_chronic_conditions::DOUBLE) * regr_syy(unique_total_physicians::DOUBLE, avg_chronic_conditions::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'avg_chronic_conditions' AS feature_a, 'inpatient_ratio' AS feature_b, 13 AS position_a, 18 AS position_b, abs(regr_sxy(inpatient_ratio::DOUBLE, avg_chronic_conditions::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_ratio::DOUBLE, avg_chronic_conditions::DOUBLE) * regr_syy(inpatient_ratio::DOUBLE, avg_chronic_conditions::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'avg_length_of_stay' AS feature_a, 'outpatient_claims' AS feature_b, 14 AS position_a, 15 AS position_b, abs(regr_sxy(outpatient_claims::DOUBLE, avg_length_of_stay::DOUBLE) / NULLIF(sqrt(regr_sxx(outpatient_claims::DOUBLE, avg_length_of_stay::DOUBLE) * regr_syy(outpatient_claims::DOUBLE, avg_length_of_stay::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'avg_length_of_stay' AS feature_a, 'inpatient_outpatient_ratio' AS feature_b, 14 AS position_a, 16 AS position_b, abs(regr_sxy(inpatient_outpatient_ratio::DOUBLE, avg_length_of_stay::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_outpatient_ratio::DOUBLE, avg_length_of_stay::DOUBLE) * regr_syy(inpatient_outpatient_ratio::DOUBLE, avg_length_of_stay::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'avg_length_of_stay' AS feature_a, 'unique_total_physicians' AS feature_b, 14 AS position_a, 17 AS position_b, abs(regr_sxy(unique_total_physicians::DOUBLE, avg_length_of_stay::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_total_physicians::DOUBLE, avg_length_of_stay::DOUBLE) * regr_syy(unique_total_physicians::DOUBLE, avg_length_of_stay::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'avg_length_of_stay' AS feature_a, 'inpatient_ratio' AS feature_b, 14 AS position_a, 18 AS position_b, abs(regr_sxy(inpatient_ratio::DOUBLE, avg_length_of_stay::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_ratio::DOUBLE, avg_length_of_stay::DOUBLE) * regr_syy(inpatient_ratio::DOUBLE, avg_length_of_stay::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'outpatient_claims' AS feature_a, 'inpatient_outpatient_ratio' AS feature_b, 15 AS position_a, 16 AS position_b, abs(regr_sxy(inpatient_outpatient_ratio::DOUBLE, outpatient_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_outpatient_ratio::DOUBLE, outpatient_claims::DOUBLE) * regr_syy(inpatient_outpatient_ratio::DOUBLE, outpatient_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'outpatient_claims' AS feature_a, 'unique_total_physicians' AS feature_b, 15 AS position_a, 17 AS position_b, abs(regr_sxy(unique_total_physicians::DOUBLE, outpatient_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_total_physicians::DOUBLE, outpatient_claims::DOUBLE) * regr_syy(unique_total_physicians::DOUBLE, outpatient_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'outpatient_claims' AS feature_a, 'inpatient_ratio' AS feature_b, 15 AS position_a, 18 AS position_b, abs(regr_sxy(inpatient_ratio::DOUBLE, outpatient_claims::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_ratio::DOUBLE, outpatient_claims::DOUBLE) * regr_syy(inpatient_ratio::DOUBLE, outpatient_claims::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'inpatient_outpatient_ratio' AS feature_a, 'unique_total_physicians' AS feature_b, 16 AS position_a, 17 AS position_b, abs(regr_sxy(unique_total_physicians::DOUBLE, inpatient_outpatient_ratio::DOUBLE) / NULLIF(sqrt(regr_sxx(unique_total_physicians::DOUBLE, inpatient_outpatient_ratio::DOUBLE) * regr_syy(unique_total_physicians::DOUBLE, inpatient_outpatient_ratio::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'inpatient_outpatient_ratio' AS feature_a, 'inpatient_ratio' AS feature_b, 16 AS position_a, 18 AS position_b, abs(regr_sxy(inpatient_ratio::DOUBLE, inpatient_outpatient_ratio::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_ratio::DOUBLE, inpatient_outpatient_ratio::DOUBLE) * regr_syy(inpatient_ratio::DOUBLE, inpatient_outpatient_ratio::DOUBLE)), 0)) AS corr FROM t
    UNION ALL SELECT 'unique_total_physicians' AS feature_a, 'inpatient_ratio' AS feature_b, 17 AS position_a, 18 AS position_b, abs(regr_sxy(inpatient_ratio::DOUBLE, unique_total_physicians::DOUBLE) / NULLIF(sqrt(regr_sxx(inpatient_ratio::DOUBLE, unique_total_physicians::DOUBLE) * regr_syy(inpatient_ratio::DOUBLE, unique_total_physicians::DOUBLE)), 0)) AS corr FROM t
)
SELECT feature_a, feature_b, position_a::INTEGER AS position_a, position_b::INTEGER AS position_b, corr FROM pairs
