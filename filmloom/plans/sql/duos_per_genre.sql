-- uses: stratum_duos
SELECT stratum AS genre, * EXCLUDE (split, stratum) FROM stratum_duos WHERE split = 'genre'
