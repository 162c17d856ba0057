-- uses: genre_rankings
SELECT * FROM genre_rankings WHERE genre_rank <= 3
