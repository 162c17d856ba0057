-- uses: duo_effects
SELECT TRY_CAST(stratum AS INTEGER) AS decade, * EXCLUDE (split, stratum) FROM duo_effects WHERE split = 'decade'
