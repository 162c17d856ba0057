-- uses: stratum_duos
SELECT TRY_CAST(stratum AS INTEGER) AS decade, * EXCLUDE (split, stratum) FROM stratum_duos WHERE split = 'decade'
