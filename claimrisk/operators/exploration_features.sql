-- Provider feature table (exploration variant) computed row by row: every
-- delivered claim row, left-joined to every matching patient row.
WITH claims AS (
    SELECT BeneID, ClaimID, Provider, InscClaimAmtReimbursed, DeductibleAmtPaid,
           ClaimStartDt, AdmissionDt, DischargeDt,
           AttendingPhysician, OperatingPhysician, OtherPhysician, 1 AS is_inpatient
    FROM inpatient_claims
    UNION ALL
    SELECT BeneID, ClaimID, Provider, InscClaimAmtReimbursed, DeductibleAmtPaid,
           ClaimStartDt, NULL, NULL,
           AttendingPhysician, OperatingPhysician, OtherPhysician, 0
    FROM outpatient_claims
),
patients AS (
    SELECT BeneID, DOB,
           (coalesce(CASE WHEN ChronicCond_Alzheimer = 2 THEN 0 ELSE ChronicCond_Alzheimer END, 0)
          + coalesce(CASE WHEN ChronicCond_HeartFailure = 2 THEN 0 ELSE ChronicCond_HeartFailure END, 0)
          + coalesce(CASE WHEN ChronicCond_KidneyDisease = 2 THEN 0 ELSE ChronicCond_KidneyDisease END, 0)
          + coalesce(CASE WHEN ChronicCond_Cancer = 2 THEN 0 ELSE ChronicCond_Cancer END, 0)
          + coalesce(CASE WHEN ChronicCond_Pulmonary = 2 THEN 0 ELSE ChronicCond_Pulmonary END, 0)
          + coalesce(CASE WHEN ChronicCond_Depression = 2 THEN 0 ELSE ChronicCond_Depression END, 0)
          + coalesce(CASE WHEN ChronicCond_Diabetes = 2 THEN 0 ELSE ChronicCond_Diabetes END, 0)
          + coalesce(CASE WHEN ChronicCond_IschemicHeart = 2 THEN 0 ELSE ChronicCond_IschemicHeart END, 0)
          + coalesce(CASE WHEN ChronicCond_Osteoporosis = 2 THEN 0 ELSE ChronicCond_Osteoporosis END, 0)
          + coalesce(CASE WHEN ChronicCond_Arthritis = 2 THEN 0 ELSE ChronicCond_Arthritis END, 0)
          + coalesce(CASE WHEN ChronicCond_Stroke = 2 THEN 0 ELSE ChronicCond_Stroke END, 0))::BIGINT AS ncc
    FROM beneficiaries
),
joined AS (
    SELECT c.*, p.DOB, p.ncc,
           datediff('day', p.DOB, c.ClaimStartDt) / 365.25 AS patient_age,
           datediff('day', c.AdmissionDt, c.DischargeDt) + 1 AS stay,
           CASE WHEN c.AttendingPhysician IS NOT NULL
                 AND c.AttendingPhysician = c.OperatingPhysician THEN 1 ELSE 0 END AS aio
    FROM claims c LEFT JOIN patients p ON c.BeneID = p.BeneID
    WHERE c.Provider IS NOT NULL
),
rollup AS (
    SELECT Provider,
           count(ClaimID)::BIGINT AS total_claims,
           coalesce(sum(InscClaimAmtReimbursed), 0)::BIGINT AS total_reimbursement,
           avg(InscClaimAmtReimbursed)::DOUBLE AS mean_reimbursement,
           max(InscClaimAmtReimbursed)::BIGINT AS max_reimbursement,
           coalesce(sum(DeductibleAmtPaid), 0)::BIGINT AS total_deductible,
           sum(is_inpatient)::BIGINT AS inpatient_claims,
           count(DISTINCT BeneID)::BIGINT AS unique_patients,
           count(DISTINCT AttendingPhysician)::BIGINT AS unique_attending_physicians,
           count(DISTINCT OperatingPhysician)::BIGINT AS unique_operating_physicians,
           count(DISTINCT OtherPhysician)::BIGINT AS unique_other_physicians,
           sum(aio)::BIGINT AS attending_is_operating_count,
           avg(patient_age)::DOUBLE AS avg_patient_age,
           avg(ncc)::DOUBLE AS avg_chronic_conditions,
           avg(stay)::DOUBLE AS avg_length_of_stay
    FROM joined GROUP BY Provider
),
physicians AS (
    SELECT Provider, count(DISTINCT physician)::BIGINT AS n
    FROM (SELECT Provider, AttendingPhysician AS physician FROM claims
          UNION ALL SELECT Provider, OperatingPhysician FROM claims
          UNION ALL SELECT Provider, OtherPhysician FROM claims)
    WHERE Provider IS NOT NULL AND physician IS NOT NULL
    GROUP BY Provider
)
SELECT r.Provider, total_claims, total_reimbursement, mean_reimbursement, max_reimbursement,
       total_deductible, inpatient_claims, unique_patients, unique_attending_physicians,
       unique_operating_physicians, unique_other_physicians, attending_is_operating_count,
       avg_patient_age, avg_chronic_conditions, avg_length_of_stay,
       (total_claims - inpatient_claims)::BIGINT AS outpatient_claims,
       inpatient_claims / NULLIF(total_claims - inpatient_claims, 0) AS inpatient_outpatient_ratio,
       coalesce(p.n, 0)::BIGINT AS unique_total_physicians
FROM rollup r LEFT JOIN physicians p ON r.Provider = p.Provider
