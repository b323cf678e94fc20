-- Providers with a label problem.
WITH labels AS (
    SELECT Provider, count(*)::BIGINT AS label_rows,
           bool_or(PotentialFraud IS NULL OR PotentialFraud NOT IN ('Yes', 'No')) AS invalid_label,
           bool_or(PotentialFraud = 'Yes') AND bool_or(PotentialFraud = 'No') AS conflicting
    FROM provider_labels GROUP BY Provider
),
claimed AS (
    SELECT DISTINCT Provider FROM (SELECT Provider FROM inpatient_claims UNION ALL SELECT Provider FROM outpatient_claims)
    WHERE Provider IS NOT NULL
),
joined AS (
    SELECT coalesce(l.Provider, c.Provider) AS Provider,
           coalesce(l.label_rows, 0)::BIGINT AS label_rows,
           coalesce(l.invalid_label, false) AS invalid_label,
           coalesce(l.conflicting, false) AS conflicting,
           l.Provider IS NOT NULL AND c.Provider IS NULL AS no_claims,
           c.Provider IS NOT NULL AND l.Provider IS NULL
             AND coalesce(l.Provider, c.Provider) NOT IN (SELECT Provider FROM scoring_roster) AS unlabelled
    FROM labels l FULL OUTER JOIN claimed c ON l.Provider = c.Provider
)
SELECT * FROM joined
WHERE invalid_label OR conflicting OR no_claims OR unlabelled OR label_rows > 1
