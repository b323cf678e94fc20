-- Labelled exploration features with inpatient_ratio appended.
SELECT *, inpatient_claims / NULLIF(total_claims, 0) AS inpatient_ratio
FROM ({{labelled_provider_features}})
