-- Claim rows failing a quarantine rule, with the sorted names of the failed rules.
WITH c AS ({{claim_rows}}),
marked AS (
    SELECT source, ClaimID, Provider, ReceivedAt,
           list_sort(list_filter([
               CASE WHEN ClaimID IS NULL THEN 'null_claim_id' END,
               CASE WHEN Provider IS NULL THEN 'null_provider' END,
               CASE WHEN InscClaimAmtReimbursed IS NULL THEN 'null_amount' END,
               CASE WHEN source = 'inpatient' AND DischargeDt IS NULL THEN 'missing_discharge' END,
               CASE WHEN source = 'inpatient' AND DischargeDt < AdmissionDt THEN 'negative_stay' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM c
)
SELECT * FROM marked WHERE len(reasons) > 0
