-- Claim rows per roster provider in each claim table.
SELECT r.Provider,
       (SELECT count(*) FROM inpatient_claims i WHERE i.Provider = r.Provider)::BIGINT AS inpatient_rows,
       (SELECT count(*) FROM outpatient_claims o WHERE o.Provider = r.Provider)::BIGINT AS outpatient_rows,
       (SELECT count(*) FROM inpatient_claims i WHERE i.Provider = r.Provider)
         + (SELECT count(*) FROM outpatient_claims o WHERE o.Provider = r.Provider) > 0 AS has_claims
FROM (SELECT DISTINCT Provider FROM scoring_roster) r
