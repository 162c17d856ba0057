-- uses: credited_movies
SELECT d.nconst AS director, a.nconst AS actor, CAST(d.decade AS VARCHAR) AS decade, d.tenths / 10 AS rating
FROM credited_movies d JOIN credited_movies a USING (tconst)
WHERE d.directs AND NOT a.directs AND d.nconst <> a.nconst
