-- Patient IDs delivered more than once, with the number of distinct row contents.
SELECT BeneID, count(*)::BIGINT AS rows,
       count(DISTINCT b)::BIGINT AS distinct_rows,
       count(DISTINCT b) > 1 AS conflicting
FROM beneficiaries b
GROUP BY BeneID
HAVING count(*) >= 2
