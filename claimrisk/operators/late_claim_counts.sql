-- Late-arriving claim rows per claim-end month.
WITH c AS (
    SELECT source, date_trunc('month', ClaimEndDt)::DATE AS month,
           epoch_us(ReceivedAt) - epoch_us(ClaimEndDt::TIMESTAMP) AS lag
    FROM ({{claim_rows}})
)
SELECT source, month, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE lag > 30 * 86400000000)::BIGINT AS late_rows,
       count(*) FILTER (WHERE lag > 180 * 86400000000)::BIGINT AS very_late_rows,
       floor(max(lag) / 86400000000)::BIGINT AS max_lag_days
FROM c GROUP BY source, month
