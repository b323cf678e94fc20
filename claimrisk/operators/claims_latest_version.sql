-- Latest delivered version per (source, ClaimID): the row with the greatest ReceivedAt.
SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY source, ClaimID ORDER BY ReceivedAt DESC) AS rn
    FROM ({{claim_rows}}) r
    WHERE ClaimID IS NOT NULL
) WHERE rn = 1
