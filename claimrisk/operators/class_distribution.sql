-- Rows per class and the fraud share of labelled rows.
WITH t AS ({{labelled_exploration}})
SELECT l.label::INTEGER AS label,
       (SELECT count(*) FROM t WHERE PotentialFraud = l.label)::BIGINT AS rows,
       (SELECT avg(PotentialFraud::DOUBLE) * 100 FROM t) AS fraud_pct
FROM (VALUES (0), (1)) l(label)
