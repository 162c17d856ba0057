SELECT * FROM (VALUES
    ('title_akas', 'title_id'),
    ('title_crew', 'tconst'),
    ('title_crew', 'directors'),
    ('title_crew', 'writers'),
    ('title_episode', 'tconst'),
    ('title_episode', 'parent_tconst'),
    ('title_principals', 'tconst'),
    ('title_principals', 'nconst'),
    ('title_ratings', 'tconst'),
    ('name_basics', 'known_for_titles')
) AS t(table_name, column_name)
