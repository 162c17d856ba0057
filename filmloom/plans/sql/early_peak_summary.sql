-- uses: early_peak_actors
SELECT median(n_movies) AS median_movies, median(span_years) AS median_span, median(rating_drop) AS median_drop,
       count(*) FILTER (best_year = first_year) AS best_in_first_year
FROM early_peak_actors
