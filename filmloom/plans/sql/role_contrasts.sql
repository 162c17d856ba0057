-- uses: talent_profiles
SELECT nconst, talents, m_n AS n_multi_role_movies, s_n AS n_single_role_movies, m_sum / (10 * m_n) AS avg_rating_multi,
       s_sum / (10 * s_n) AS avg_rating_single, (m_sum * s_n - s_sum * m_n) / (10 * m_n * s_n) AS rating_gain
FROM (
    SELECT nconst, talents, count(*) FILTER (roles LIKE '%+%') AS m_n, count(*) FILTER (roles NOT LIKE '%+%') AS s_n,
           sum(round(average_rating * 10)) FILTER (roles LIKE '%+%') AS m_sum,
           sum(round(average_rating * 10)) FILTER (roles NOT LIKE '%+%') AS s_sum
    FROM talent_profiles JOIN film_role_sets USING (nconst) GROUP BY ALL
)
