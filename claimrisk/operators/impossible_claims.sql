-- Claims after the patient's death, or inside a stay with another provider.
WITH claims AS (
    SELECT 'inpatient' AS source, ClaimID, BeneID, Provider, ClaimStartDt, ClaimEndDt FROM inpatient_claims
    UNION
    SELECT 'outpatient', ClaimID, BeneID, Provider, ClaimStartDt, ClaimEndDt FROM outpatient_claims
),
judged AS (
    SELECT c.*,
           coalesce(ClaimStartDt > (SELECT max(DOD) FROM beneficiaries b WHERE b.BeneID = c.BeneID), false) AS after_death,
           (SELECT count(*) FROM (SELECT DISTINCT BeneID, Provider, AdmissionDt, DischargeDt FROM inpatient_claims) s
            WHERE s.BeneID = c.BeneID AND s.Provider <> c.Provider
              AND s.AdmissionDt < c.ClaimStartDt AND c.ClaimEndDt < s.DischargeDt) AS other_stays
    FROM claims c
)
SELECT * FROM judged WHERE after_death OR other_stays > 0
