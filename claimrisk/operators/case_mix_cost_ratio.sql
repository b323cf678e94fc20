-- Each stay against the mean amount of other providers' stays in its group.
WITH stays AS (
    SELECT Provider, DiagnosisGroupCode AS grp, InscClaimAmtReimbursed AS amount
    FROM inpatient_claims
    WHERE Provider IS NOT NULL AND InscClaimAmtReimbursed IS NOT NULL
),
peers AS (
    SELECT p.Provider, p.grp, avg(s.amount) AS peer_mean
    FROM (SELECT DISTINCT Provider, grp FROM stays) p
    JOIN stays s ON s.grp = p.grp AND s.Provider <> p.Provider
    GROUP BY ALL
)
SELECT s.Provider, count(*) AS stays, count(peer_mean) AS comparable_stays,
       coalesce(sum(amount) FILTER (peer_mean IS NOT NULL), 0)::BIGINT AS actual,
       coalesce(sum(peer_mean), 0)::DOUBLE AS expected,
       coalesce(sum(amount) FILTER (peer_mean IS NOT NULL), 0) / nullif(coalesce(sum(peer_mean), 0), 0) AS cost_ratio
FROM stays s LEFT JOIN peers p ON s.Provider = p.Provider AND s.grp = p.grp
GROUP BY s.Provider
