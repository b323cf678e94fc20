-- The model features over each month's claims, and their change since the
-- provider's month before.
WITH claims AS (
    SELECT date_trunc('month', ClaimEndDt)::DATE AS month, BeneID, ClaimID, Provider,
           InscClaimAmtReimbursed AS amount, ClaimStartDt, AttendingPhysician,
           datediff('day', AdmissionDt, DischargeDt) + 1 AS stay, 1 AS is_inpatient
    FROM inpatient_claims
    UNION ALL
    SELECT date_trunc('month', ClaimEndDt)::DATE, BeneID, ClaimID, Provider,
           InscClaimAmtReimbursed, ClaimStartDt, AttendingPhysician, NULL, 0
    FROM outpatient_claims
),
patients AS ({{patient_condition_counts}}),
monthly AS (
    SELECT Provider, month,
           count(ClaimID) AS total_claims,
           coalesce(sum(amount), 0)::BIGINT AS total_reimbursement,
           avg(amount) AS mean_reimbursement,
           max(amount) AS max_reimbursement,
           count(DISTINCT AttendingPhysician) AS unique_attending_physicians,
           avg(datediff('day', DOB, ClaimStartDt) / 365.25) AS avg_patient_age,
           avg(num_chronic_conditions) AS avg_chronic_conditions,
           avg(stay) AS avg_length_of_stay,
           sum(is_inpatient) / nullif(count(ClaimID), 0) AS inpatient_ratio
    FROM claims LEFT JOIN patients ON claims.BeneID = patients.BeneID
    WHERE Provider IS NOT NULL
    GROUP BY Provider, month
)
SELECT *,
       total_claims - lag(total_claims) OVER w AS change_total_claims,
       total_reimbursement - lag(total_reimbursement) OVER w AS change_total_reimbursement,
       mean_reimbursement - lag(mean_reimbursement) OVER w AS change_mean_reimbursement,
       max_reimbursement - lag(max_reimbursement) OVER w AS change_max_reimbursement,
       unique_attending_physicians - lag(unique_attending_physicians) OVER w AS change_unique_attending_physicians,
       avg_patient_age - lag(avg_patient_age) OVER w AS change_avg_patient_age,
       avg_chronic_conditions - lag(avg_chronic_conditions) OVER w AS change_avg_chronic_conditions,
       avg_length_of_stay - lag(avg_length_of_stay) OVER w AS change_avg_length_of_stay,
       inpatient_ratio - lag(inpatient_ratio) OVER w AS change_inpatient_ratio
FROM monthly WINDOW w AS (PARTITION BY Provider ORDER BY month)
