-- Claims (as received last) that bill the same patient, dates, diagnoses and procedures.
WITH claim_lines AS (
    SELECT 'inpatient' AS source, ClaimID, ReceivedAt, BeneID, ClaimStartDt, ClaimEndDt, Provider, InscClaimAmtReimbursed,
           list_sort(list_distinct([ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10])) AS diagnoses,
           list_sort(list_distinct([ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6])) AS procedures
    FROM inpatient_claims WHERE ClaimID IS NOT NULL
    UNION ALL
    SELECT 'outpatient' AS source, ClaimID, ReceivedAt, BeneID, ClaimStartDt, ClaimEndDt, Provider, InscClaimAmtReimbursed,
           list_sort(list_distinct([ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10])) AS diagnoses,
           list_sort(list_distinct([ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6])) AS procedures
    FROM outpatient_claims WHERE ClaimID IS NOT NULL
),
latest AS (
    SELECT * FROM claim_lines c
    WHERE len(diagnoses) > 0
      AND ReceivedAt = (SELECT max(ReceivedAt) FROM claim_lines l WHERE l.source = c.source AND l.ClaimID = c.ClaimID)
),
amounts AS (
    SELECT BeneID, ClaimStartDt, ClaimEndDt, diagnoses, procedures, source, ClaimID,
           max(coalesce(InscClaimAmtReimbursed, 0)) AS amount
    FROM latest GROUP BY ALL
),
billers AS (
    SELECT BeneID, ClaimStartDt, ClaimEndDt, diagnoses, procedures, count(DISTINCT Provider) AS providers
    FROM latest GROUP BY ALL
)
SELECT BeneID, ClaimStartDt, ClaimEndDt, list(ClaimID ORDER BY ClaimID) AS claim_ids, any_value(providers) AS providers,
       sum(amount)::BIGINT AS billed, (sum(amount) - max(amount))::BIGINT AS excess
FROM amounts JOIN billers USING (BeneID, ClaimStartDt, ClaimEndDt, diagnoses, procedures)
GROUP BY BeneID, ClaimStartDt, ClaimEndDt, diagnoses, procedures HAVING count(*) > 1
