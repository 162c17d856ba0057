SELECT DISTINCT * FROM title_ratings
WHERE average_rating BETWEEN 1 AND 10 AND tconst IN (SELECT tconst FROM title_basics)
