-- uses: entity_texts, select_people, clean_people
SELECT select_people.*, primary_name, birth_year, death_year, intro_clean AS biography, source_url, retrieved_at,
       CASE WHEN entity_id IS NULL THEN 'not looked up yet' WHEN article IS NULL THEN 'no English Wikipedia article'
            WHEN biography IS NULL THEN 'article found but no usable text' END AS note
FROM select_people JOIN clean_people USING (nconst) LEFT JOIN entity_texts ON entity_id = nconst
