-- uses: original_language
SELECT tconst, voted_language, CASE WHEN settled THEN voted_language ELSE original_language END AS original_language,
       CASE WHEN settled THEN 'wikidata+akas' ELSE language_source END AS language_source
FROM original_language
JOIN (SELECT tconst, len(claimed) > 1 AND list_contains(claimed, voted_language) AS settled FROM language_evidence)
    USING (tconst)
