-- uses: film_role_sets
SELECT nconst, string_agg(role, '+' ORDER BY role) AS talents, max(n) FILTER (role = 'act') AS n_act,
       max(n) FILTER (role = 'direct') AS n_direct, max(n) FILTER (role = 'write') AS n_write
FROM (
    SELECT nconst, role, count(*) AS n
    FROM (SELECT nconst, unnest(string_split(roles, '+')) AS role FROM film_role_sets) GROUP BY ALL HAVING n >= 3
)
GROUP BY nconst HAVING count(*) >= 2
