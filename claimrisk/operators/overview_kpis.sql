-- Headline counts of the labelled feature table and the roster.
WITH t AS ({{labelled_provider_features}})
SELECT count(*)::BIGINT AS providers,
       count(*) FILTER (WHERE PotentialFraud = 1)::BIGINT AS fraud_labelled,
       (count(*) FILTER (WHERE PotentialFraud = 1))::DOUBLE * 100 / NULLIF(count(*), 0) AS fraud_pct,
       (SELECT count(*) FROM scoring_roster)::BIGINT AS roster_size
FROM t
