-- uses: single_hits
SELECT count(s.nconst) AS n_strict, count(*) FILTER (b.nconst = s.nconst) AS n_kept,
       count(*) FILTER (b.hit_votes < 1000) AS base_hits_under_1000,
       count(*) FILTER (b.hit_year = 2026) AS base_hits_2026, count(*) FILTER (s.hit_year = 2026) AS strict_hits_2026
FROM (SELECT * FROM single_hits WHERE min_votes = 100) b
FULL JOIN (SELECT * FROM single_hits WHERE min_votes = 1000) s ON b.nconst = s.nconst
