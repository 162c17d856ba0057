-- uses: resolve_articles, extract_page_texts
SELECT entity_id, article, source_url, retrieved_at, intro, plot, intro_clean, plot_clean
FROM resolve_articles
LEFT JOIN extract_page_texts t ON t.title = page_title
LEFT JOIN current_pages p ON p.title = page_title
