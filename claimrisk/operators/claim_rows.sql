-- Both claim tables in the current-claims layout, tagged with their source.
SELECT 'inpatient' AS source, BeneID, ClaimID, ClaimStartDt, ClaimEndDt, Provider, InscClaimAmtReimbursed, DeductibleAmtPaid, AttendingPhysician, OperatingPhysician, OtherPhysician, AdmissionDt, DischargeDt, ReceivedAt, ClmAdmitDiagnosisCode, DiagnosisGroupCode, ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10, ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6
FROM inpatient_claims
UNION ALL
SELECT 'outpatient', BeneID, ClaimID, ClaimStartDt, ClaimEndDt, Provider, InscClaimAmtReimbursed, DeductibleAmtPaid, AttendingPhysician, OperatingPhysician, OtherPhysician, NULL::DATE, NULL::DATE, ReceivedAt, ClmAdmitDiagnosisCode, NULL::VARCHAR, ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10, ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6
FROM outpatient_claims
