-- uses: duo_effects
SELECT stratum AS genre, * EXCLUDE (split, stratum) FROM duo_effects WHERE split = 'genre'
