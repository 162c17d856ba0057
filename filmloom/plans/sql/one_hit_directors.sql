-- uses: single_hits, clean_people
SELECT nconst, primary_name, hit_title, hit_year, hit_rating, hit_votes, n_others, others_avg_rating
FROM single_hits LEFT JOIN clean_people USING (nconst)
WHERE min_votes = 100
