-- Ten-field JSON profile per provider with claims.
WITH f AS ({{provider_features}})
SELECT Provider, to_json({
    'Provider ID': Provider,
    'Total Claims': total_claims,
    'Total Money Claimed': '$' || format('{:,.2f}', round_even(total_reimbursement::DOUBLE * 100, 0) / 100),
    'Average Claim Amount': '$' || format('{:,.2f}', round_even(mean_reimbursement * 100, 0) / 100),
    'Inpatient Care Ratio': format('{:.1f}', round_even(inpatient_ratio * 100 * 10, 0) / 10) || '%',
    'Number of Patients': unique_patients,
    'Number of Main Doctors': unique_attending_physicians,
    'Times Main Doctor Was Also Surgeon': attending_is_operating_count,
    'Average Patient Age': format('{:.1f}', round_even(avg_patient_age * 10, 0) / 10) || ' years',
    'Average Health Conditions per Patient': format('{:.1f}', round_even(avg_chronic_conditions * 10, 0) / 10)
})::VARCHAR AS card
FROM f
