-- uses: rated_films, clean_crew
SELECT *, unnest(string_split(directors, ',')) AS nconst FROM rated_films JOIN clean_crew USING (tconst)
