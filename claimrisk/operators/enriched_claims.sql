-- Claim-level table: both claim tables, tagged, left-joined to every matching patient row.
WITH c AS (
    SELECT BeneID, ClaimID, ClaimStartDt, ClaimEndDt, Provider, InscClaimAmtReimbursed, AttendingPhysician, OperatingPhysician, OtherPhysician, ClmAdmitDiagnosisCode, DeductibleAmtPaid, ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10, ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6, ReceivedAt, AdmissionDt, DischargeDt, DiagnosisGroupCode, 1 AS is_inpatient FROM inpatient_claims
    UNION ALL
    SELECT BeneID, ClaimID, ClaimStartDt, ClaimEndDt, Provider, InscClaimAmtReimbursed, AttendingPhysician, OperatingPhysician, OtherPhysician, ClmAdmitDiagnosisCode, DeductibleAmtPaid, ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10, ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6, ReceivedAt, NULL::DATE, NULL::DATE, NULL::VARCHAR, 0 FROM outpatient_claims
),
b AS (
    SELECT *, (coalesce(CASE WHEN ChronicCond_Alzheimer = 2 THEN 0 ELSE ChronicCond_Alzheimer END, 0)
      + coalesce(CASE WHEN ChronicCond_HeartFailure = 2 THEN 0 ELSE ChronicCond_HeartFailure END, 0)
      + coalesce(CASE WHEN ChronicCond_KidneyDisease = 2 THEN 0 ELSE ChronicCond_KidneyDisease END, 0)
      + coalesce(CASE WHEN ChronicCond_Cancer = 2 THEN 0 ELSE ChronicCond_Cancer END, 0)
      + coalesce(CASE WHEN ChronicCond_Pulmonary = 2 THEN 0 ELSE ChronicCond_Pulmonary END, 0)
      + coalesce(CASE WHEN ChronicCond_Depression = 2 THEN 0 ELSE ChronicCond_Depression END, 0)
      + coalesce(CASE WHEN ChronicCond_Diabetes = 2 THEN 0 ELSE ChronicCond_Diabetes END, 0)
      + coalesce(CASE WHEN ChronicCond_IschemicHeart = 2 THEN 0 ELSE ChronicCond_IschemicHeart END, 0)
      + coalesce(CASE WHEN ChronicCond_Osteoporosis = 2 THEN 0 ELSE ChronicCond_Osteoporosis END, 0)
      + coalesce(CASE WHEN ChronicCond_Arthritis = 2 THEN 0 ELSE ChronicCond_Arthritis END, 0)
      + coalesce(CASE WHEN ChronicCond_Stroke = 2 THEN 0 ELSE ChronicCond_Stroke END, 0))::BIGINT AS num_chronic_conditions
    FROM beneficiaries
)
SELECT c.ClaimID, c.BeneID, c.Provider, c.is_inpatient, c.ClaimStartDt, c.AdmissionDt, c.DischargeDt, c.InscClaimAmtReimbursed, c.DeductibleAmtPaid, c.AttendingPhysician, c.OperatingPhysician, c.OtherPhysician, b.DOB, b.num_chronic_conditions, datediff('day', b.DOB, c.ClaimStartDt) / 365.25 AS patient_age, (datediff('day', c.AdmissionDt, c.DischargeDt) + 1)::INTEGER AS length_of_stay, CASE WHEN c.AttendingPhysician IS NOT NULL AND c.AttendingPhysician = c.OperatingPhysician THEN 1 ELSE 0 END AS attending_is_operating, c.ClaimEndDt, c.ClmAdmitDiagnosisCode, c.DiagnosisGroupCode, c.ClmDiagnosisCode_1, c.ClmDiagnosisCode_2, c.ClmDiagnosisCode_3, c.ClmDiagnosisCode_4, c.ClmDiagnosisCode_5, c.ClmDiagnosisCode_6, c.ClmDiagnosisCode_7, c.ClmDiagnosisCode_8, c.ClmDiagnosisCode_9, c.ClmDiagnosisCode_10, c.ClmProcedureCode_1, c.ClmProcedureCode_2, c.ClmProcedureCode_3, c.ClmProcedureCode_4, c.ClmProcedureCode_5, c.ClmProcedureCode_6, c.ReceivedAt, b.DOD, b.Gender, b.Race, b.RenalDiseaseIndicator, b.State, b.County, b.NoOfMonths_PartACov, b.NoOfMonths_PartBCov, b.ChronicCond_Alzheimer, b.ChronicCond_HeartFailure, b.ChronicCond_KidneyDisease, b.ChronicCond_Cancer, b.ChronicCond_Pulmonary, b.ChronicCond_Depression, b.ChronicCond_Diabetes, b.ChronicCond_IschemicHeart, b.ChronicCond_Osteoporosis, b.ChronicCond_Arthritis, b.ChronicCond_Stroke, b.IPAnnualReimbursementAmt, b.IPAnnualDeductibleAmt, b.OPAnnualReimbursementAmt, b.OPAnnualDeductibleAmt
FROM c LEFT JOIN b ON c.BeneID = b.BeneID
