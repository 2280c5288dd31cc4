-- uses: promotable_bars
SELECT * EXCLUDE (kind, mark) FROM promotable_bars WHERE kind = 'rates' AND (mark IS NULL OR datetime > mark)
