-- uses: talent_profiles
SELECT roles AS roles_on_movie, count(*) AS n_credits, count(DISTINCT nconst) AS n_people,
       avg(average_rating) AS avg_rating,
       list_sort(list(average_rating))[(count(*) + 1) // 2] AS median_rating, avg(num_votes) AS avg_votes
FROM film_role_sets SEMI JOIN talent_profiles USING (nconst)
GROUP BY roles
