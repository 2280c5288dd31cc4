-- uses: index_panels
SELECT symbol, datetime, lead(close) OVER (PARTITION BY symbol ORDER BY datetime) AS label, COLUMNS('_close$'),
    (('0x' || md5(symbol || '|' || floor(epoch(datetime))::BIGINT)[:8])::BIGINT % 100)::INTEGER AS draw
FROM index_panels
WHERE period = 'training'
QUALIFY label IS NOT NULL
