-- The raw titles that have a rating, with repeated rows counted once.
SELECT * FROM (SELECT DISTINCT * FROM title_basics) JOIN (SELECT DISTINCT * FROM title_ratings) USING (tconst)
