-- Records of batches that a stop interrupted; recovered: a committed batch of the query delivered the offset.
WITH commits AS (SELECT DISTINCT * FROM stream_commits),
records AS (SELECT DISTINCT "partition", "offset", msg_ts, value FROM post_messages)
SELECT DISTINCT c.query_id, c.batch_id, r."partition", r."offset", r.msg_ts, r.value,
  EXISTS (
    SELECT 1 FROM commits d
    WHERE d.query_id = c.query_id AND d."partition" = r."partition" AND d.committed_at IS NOT NULL
      AND r."offset" >= d.start_offset AND r."offset" < d.end_offset
  ) AS recovered
FROM commits c JOIN records r ON r."partition" = c."partition" AND r."offset" >= c.start_offset AND r."offset" < c.end_offset
WHERE c.committed_at IS NULL
