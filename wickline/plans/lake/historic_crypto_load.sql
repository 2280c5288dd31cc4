-- uses: file_bars
SELECT * EXCLUDE (asset_type) FROM file_bars WHERE asset_type = 'cryptos'
