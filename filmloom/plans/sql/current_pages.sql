SELECT * FROM wiki_pages QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY title)
