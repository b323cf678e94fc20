-- Days in hospital per patient, joined up into episodes, and the next episode within 30 days.
WITH stays AS (
    SELECT DISTINCT BeneID, Provider, AdmissionDt AS a, DischargeDt AS d
    FROM inpatient_claims WHERE Provider IS NOT NULL AND DischargeDt >= AdmissionDt
),
starts AS (
    SELECT DISTINCT BeneID, a AS begun FROM stays s
    WHERE NOT EXISTS (SELECT 1 FROM stays o WHERE o.BeneID = s.BeneID AND o.a < s.a AND o.d >= s.a)
),
placed AS (
    SELECT s.*, (SELECT max(begun) FROM starts t WHERE t.BeneID = s.BeneID AND t.begun <= s.a) AS begun FROM stays s
),
episodes AS (
    SELECT BeneID, begun, max(d) AS ended, first(Provider ORDER BY d DESC, a DESC, Provider) AS Provider
    FROM placed GROUP BY BeneID, begun
),
followed AS (
    SELECT e.Provider, n.Provider AS next_provider,
           coalesce(n.begun - e.ended <= 30, false) AS back
    FROM episodes e LEFT JOIN episodes n
      ON n.BeneID = e.BeneID
     AND n.begun = (SELECT min(begun) FROM starts t WHERE t.BeneID = e.BeneID AND t.begun > e.begun)
)
SELECT Provider, count(*) AS episodes, count(*) FILTER (back) AS readmissions,
       count(*) FILTER (back AND next_provider <> Provider) AS elsewhere,
       count(*) FILTER (back) / count(*) AS readmission_rate
FROM followed GROUP BY Provider
