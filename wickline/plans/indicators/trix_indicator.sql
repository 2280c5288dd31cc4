-- uses: smoothed_closes
SELECT * EXCLUDE (scope)
    REPLACE (if(abs(trix) < 1e-9, 0, trix) AS trix, if(abs(trix_signal) < 1e-9, 0, trix_signal) AS trix_signal)
FROM smoothed_closes
WHERE scope = 'history'
