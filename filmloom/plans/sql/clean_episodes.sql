SELECT DISTINCT * FROM title_episode
WHERE tconst IN (SELECT tconst FROM title_basics) AND parent_tconst IN (SELECT tconst FROM title_basics)
