-- uses: runtime_outliers
SELECT CAST(row_number() OVER (ORDER BY z_score, genre, tconst) AS INTEGER) AS place,
       genre, tconst, primary_title, runtime_minutes, z_score
FROM runtime_outliers WHERE direction = 'shorter'
QUALIFY place <= 10
