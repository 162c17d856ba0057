-- uses: successful_films
-- Every claim about a successful film, and one empty row for a film without any.
SELECT tconst,
       lower(trim(coalesce(nullif(iso1.value, ''), nullif(iso3.value, ''),
                           nullif(CASE WHEN length(pieces[-1]) = 2 THEN pieces[1] ELSE pieces[-1] END, '')),
                           ' ')) AS language_code,
       string_split(film.value, '/')[-1] AS item_id, lang_label.value AS language_label,
       replace(film.value, 'http://data.example/entity/', 'https://data.example/wiki/') AS source_url, retrieved_at,
       CASE WHEN claim_id IS NULL THEN 'no Wikidata item with this id'
            WHEN language_code IS NULL THEN 'no ISO code for the original language' END AS note
FROM successful_films
LEFT JOIN (SELECT *, string_split(wm.value, '-') AS pieces FROM language_claims) ON title_ref.value = tconst
