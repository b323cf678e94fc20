-- Physicians that also work for another provider labelled 'Yes'.
WITH claims AS (
    SELECT Provider, AttendingPhysician, OperatingPhysician, OtherPhysician FROM inpatient_claims
    UNION ALL
    SELECT Provider, AttendingPhysician, OperatingPhysician, OtherPhysician FROM outpatient_claims
),
work AS (
    SELECT Provider, AttendingPhysician AS physician FROM claims
    UNION SELECT Provider, OperatingPhysician FROM claims
    UNION SELECT Provider, OtherPhysician FROM claims
),
links AS (
    SELECT w.Provider, w.physician, f.Provider AS other
    FROM work w LEFT JOIN work f
      ON w.physician = f.physician AND w.Provider <> f.Provider
     AND f.Provider IN (SELECT Provider FROM provider_labels WHERE PotentialFraud = 'Yes')
    WHERE w.Provider IS NOT NULL
)
SELECT Provider, count(DISTINCT physician) AS physicians,
       count(DISTINCT physician) FILTER (other IS NOT NULL) AS exposed_physicians,
       count(DISTINCT other) AS fraud_providers,
       count(DISTINCT physician) FILTER (other IS NOT NULL) / nullif(count(DISTINCT physician), 0) AS exposure
FROM links GROUP BY Provider
