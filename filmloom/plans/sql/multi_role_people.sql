-- uses: role_contrasts, clean_people
SELECT nconst, primary_name, role_contrasts.* EXCLUDE (nconst)
FROM role_contrasts LEFT JOIN clean_people USING (nconst)
WHERE n_multi_role_movies > 0
