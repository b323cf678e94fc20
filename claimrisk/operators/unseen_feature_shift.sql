-- Two-sample comparison of each model feature: labelled providers in the first
-- feed against roster providers in the unseen one.
WITH train AS (
    SELECT * FROM ({{provider_features}})
    WHERE Provider IN (SELECT Provider FROM provider_labels WHERE PotentialFraud IN ('Yes', 'No'))
),
unseen AS (
    SELECT * FROM ({{unseen_:provider_features}}) WHERE Provider IN (SELECT Provider FROM scoring_roster)
),
sides AS (
    UNPIVOT (
        SELECT side, total_claims::DOUBLE AS total_claims, total_reimbursement::DOUBLE AS total_reimbursement,
               mean_reimbursement, max_reimbursement::DOUBLE AS max_reimbursement,
               unique_attending_physicians::DOUBLE AS unique_attending_physicians,
               avg_patient_age, avg_chronic_conditions, avg_length_of_stay, inpatient_ratio
        FROM (SELECT 'train' AS side, * FROM train UNION ALL SELECT 'unseen', * FROM unseen)
    ) ON COLUMNS(* EXCLUDE side) INTO NAME feature VALUE value
),
shares AS (
    SELECT x.feature, x.value,
           (SELECT avg((s.value <= x.value)::INT) FROM sides s WHERE s.feature = x.feature AND s.side = 'train') AS a,
           (SELECT avg((s.value <= x.value)::INT) FROM sides s WHERE s.feature = x.feature AND s.side = 'unseen') AS b
    FROM (SELECT DISTINCT feature, value FROM sides) x
)
SELECT feature,
       count(*) FILTER (side = 'train') AS train_rows,
       count(*) FILTER (side = 'unseen') AS unseen_rows,
       median(value) FILTER (side = 'train') AS train_median,
       median(value) FILTER (side = 'unseen') AS unseen_median,
       (SELECT max(abs(a - b)) FROM shares h WHERE h.feature = sides.feature) AS shift
FROM sides GROUP BY feature
