-- Rows violating each defect rule, per claim table.
WITH c AS ({{claim_rows}}),
rules AS (
    SELECT source, 'null_claim_id' AS rule, count(*) FILTER (WHERE ClaimID IS NULL) AS v FROM c GROUP BY source
    UNION ALL SELECT source, 'null_provider', count(*) FILTER (WHERE Provider IS NULL) FROM c GROUP BY source
    UNION ALL SELECT source, 'null_amount', count(*) FILTER (WHERE InscClaimAmtReimbursed IS NULL) FROM c GROUP BY source
    UNION ALL SELECT source, 'unknown_patient',
        count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM beneficiaries b WHERE b.BeneID = c.BeneID)) FROM c GROUP BY source
    UNION ALL SELECT source, 'exact_repeat', count(*) - count(DISTINCT c) FROM c GROUP BY source
    UNION ALL SELECT source, 'claim_id_versions', sum(d - 1) FROM (
        SELECT source, ClaimID, count(*) AS d FROM (SELECT DISTINCT * FROM c WHERE ClaimID IS NOT NULL)
        GROUP BY source, ClaimID) GROUP BY source
    UNION ALL SELECT source, 'end_before_start', count(*) FILTER (WHERE ClaimEndDt < ClaimStartDt) FROM c GROUP BY source
    UNION ALL SELECT source, 'negative_stay',
        count(*) FILTER (WHERE source = 'inpatient' AND DischargeDt < AdmissionDt) FROM c GROUP BY source
    UNION ALL SELECT source, 'missing_discharge',
        count(*) FILTER (WHERE source = 'inpatient' AND DischargeDt IS NULL) FROM c GROUP BY source
    UNION ALL SELECT source, 'unlisted_provider', count(*) FILTER (WHERE Provider IS NOT NULL
        AND Provider NOT IN (SELECT Provider FROM provider_labels WHERE Provider IS NOT NULL)
        AND Provider NOT IN (SELECT Provider FROM scoring_roster)) FROM c GROUP BY source
)
SELECT source, rule, coalesce(v, 0)::BIGINT AS violations FROM rules
