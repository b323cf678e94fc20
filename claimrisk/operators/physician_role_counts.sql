-- Distinct physicians per provider in each role and across roles.
WITH c AS (
    SELECT Provider, AttendingPhysician, OperatingPhysician, OtherPhysician FROM inpatient_claims
    UNION ALL
    SELECT Provider, AttendingPhysician, OperatingPhysician, OtherPhysician FROM outpatient_claims
),
roles AS (
    SELECT Provider, AttendingPhysician AS physician FROM c
    UNION ALL SELECT Provider, OperatingPhysician FROM c
    UNION ALL SELECT Provider, OtherPhysician FROM c
)
SELECT p.Provider,
       count(DISTINCT AttendingPhysician)::BIGINT AS attending,
       count(DISTINCT OperatingPhysician)::BIGINT AS operating,
       count(DISTINCT OtherPhysician)::BIGINT AS other,
       coalesce((SELECT count(DISTINCT physician) FROM roles r WHERE r.Provider = p.Provider), 0)::BIGINT AS all_roles
FROM c p
WHERE p.Provider IS NOT NULL
GROUP BY p.Provider
