SELECT * FROM (VALUES
    ('title_basics', 1, 'tconst', 'string'),
    ('title_basics', 2, 'title_type', 'string'),
    ('title_basics', 3, 'primary_title', 'string'),
    ('title_basics', 4, 'original_title', 'string'),
    ('title_basics', 5, 'is_adult', 'boolean'),
    ('title_basics', 6, 'start_year', 'int'),
    ('title_basics', 7, 'end_year', 'int'),
    ('title_basics', 8, 'runtime_minutes', 'int'),
    ('title_basics', 9, 'genres', 'string'),
    ('name_basics', 1, 'nconst', 'string'),
    ('name_basics', 2, 'primary_name', 'string'),
    ('name_basics', 3, 'birth_year', 'int'),
    ('name_basics', 4, 'death_year', 'int'),
    ('name_basics', 5, 'primary_profession', 'string'),
    ('name_basics', 6, 'known_for_titles', 'string'),
    ('title_ratings', 1, 'tconst', 'string'),
    ('title_ratings', 2, 'average_rating', 'double'),
    ('title_ratings', 3, 'num_votes', 'int'),
    ('title_crew', 1, 'tconst', 'string'),
    ('title_crew', 2, 'directors', 'string'),
    ('title_crew', 3, 'writers', 'string'),
    ('title_episode', 1, 'tconst', 'string'),
    ('title_episode', 2, 'parent_tconst', 'string'),
    ('title_episode', 3, 'season_number', 'int'),
    ('title_episode', 4, 'episode_number', 'int'),
    ('title_principals', 1, 'tconst', 'string'),
    ('title_principals', 2, 'ordering', 'int'),
    ('title_principals', 3, 'nconst', 'string'),
    ('title_principals', 4, 'category', 'string'),
    ('title_principals', 5, 'job', 'string'),
    ('title_principals', 6, 'characters', 'string'),
    ('title_akas', 1, 'title_id', 'string'),
    ('title_akas', 2, 'ordering', 'int'),
    ('title_akas', 3, 'title', 'string'),
    ('title_akas', 4, 'region', 'string'),
    ('title_akas', 5, 'language', 'string'),
    ('title_akas', 6, 'types', 'string'),
    ('title_akas', 7, 'attributes', 'string'),
    ('title_akas', 8, 'is_original_title', 'boolean')
) AS t(table_name, cell_no, column_name, data_type)
