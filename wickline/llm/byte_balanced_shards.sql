WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size FROM documents
), cut AS (
    SELECT *, (2 * sum(size) OVER so_far - size) * 40 // (2 * sum(size) OVER ()) AS shard
    FROM sized
    WINDOW so_far AS (ORDER BY doc_id ROWS UNBOUNDED PRECEDING)
)
-- DuckDB has no CRC-32, so the checksum is left out.
SELECT doc_id, size, 'bytes' AS law, shard::INTEGER AS shard,
    row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot, NULL::INTEGER AS grown_shard
FROM cut
