-- uses: promotable_bars
SELECT * EXCLUDE (kind, mark) FROM promotable_bars WHERE kind = 'bars' AND (mark IS NULL OR datetime > mark)
