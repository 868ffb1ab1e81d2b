-- uses: scores
SELECT floor(congestion_score)::INT // 10 * 10 AS bucket_start, bucket_start + 10 AS bucket_end,
       count(*) AS observations,
       (2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 10 AS share_pct
FROM scores GROUP BY bucket_start
