-- Provider IDs found in either claim table.
SELECT DISTINCT Provider FROM (
    SELECT Provider FROM inpatient_claims UNION ALL SELECT Provider FROM outpatient_claims)
WHERE Provider IS NOT NULL
