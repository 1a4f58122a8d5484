"""Reference SQL (DuckDB dialect) for the film and tag reports, over views named
after the tables (``film_ratings``, ``film_titles``, ``film_tags``)."""

from __future__ import annotations

from tidewater.plans.taxi_sql import half

CURRENT_CTE = """current_ratings AS (
    SELECT userid, movieid, rating, rated_at FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY userid, movieid ORDER BY rated_at DESC, rating DESC) AS rn
        FROM film_ratings
    ) WHERE rn = 1
)"""

GENRES_CTE = """genres AS (
    SELECT movieid, genre FROM (
        SELECT movieid, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM film_titles
    ) WHERE genre <> ''
)"""

FILMS_CTE = f"""{CURRENT_CTE},
films AS (
    SELECT movieid, COUNT(*) AS votes, {half("AVG(rating)", 2)} AS mean_rating
    FROM current_ratings GROUP BY movieid
)"""

# Best mean rating among films with at least 30 votes.
FILM_TOP_RATED_SQL = f"""
WITH {FILMS_CTE},
best AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY mean_rating DESC, votes DESC, movieid) AS INT) AS position, *
    FROM films WHERE votes >= 30 ORDER BY mean_rating DESC, votes DESC, movieid LIMIT 10
)
SELECT b.position, b.movieid, t.title, b.votes, b.mean_rating
FROM best b LEFT JOIN film_titles t ON t.movieid = b.movieid
"""

# Votes, rated films and mean rating per genre.
FILM_GENRE_POPULARITY_SQL = f"""
WITH {CURRENT_CTE}, {GENRES_CTE}
SELECT g.genre, COUNT(*) AS votes, COUNT(DISTINCT c.movieid) AS films, {half("AVG(c.rating)", 2)} AS mean_rating
FROM current_ratings c JOIN genres g ON g.movieid = c.movieid
GROUP BY g.genre
"""

# Ratings, mean rating and first and last rating time per user.
FILM_USER_ACTIVITY_SQL = f"""
WITH {CURRENT_CTE}
SELECT userid, COUNT(*) AS ratings, {half("AVG(rating)", 2)} AS mean_rating,
       MIN(rated_at) AS first_rated, MAX(rated_at) AS last_rated
FROM current_ratings GROUP BY userid
"""

# The three best titled films of each genre among films with at least 30 votes.
FILM_GENRE_RANK_SQL = f"""
WITH {FILMS_CTE}, {GENRES_CTE},
ranked AS (
    SELECT g.genre, f.movieid, t.title, f.votes, f.mean_rating,
           ROW_NUMBER() OVER (PARTITION BY g.genre ORDER BY f.mean_rating DESC, f.votes DESC, f.movieid) AS position
    FROM films f JOIN film_titles t ON t.movieid = f.movieid JOIN genres g ON g.movieid = f.movieid
    WHERE f.votes >= 30
)
SELECT genre, CAST(position AS INT) AS position, movieid, title, votes, mean_rating FROM ranked WHERE position <= 3
"""

# Current ratings, users and films per rating year (UTC).
FILM_YEARLY_TOTALS_SQL = f"""
WITH {CURRENT_CTE}
SELECT CAST(year(make_timestamp(rated_at * 1000000)) AS INT) AS year, COUNT(*) AS ratings,
       COUNT(DISTINCT userid) AS users, COUNT(DISTINCT movieid) AS films
FROM current_ratings GROUP BY 1
"""

TAG_WORDS_CTE = "tag_words AS (SELECT unnest(string_split(tag, ' ')) AS word FROM film_tags)"

# One row per word of every tag, with its position.
TAG_TOKENS_SQL = """
SELECT userid, movieid, tagged_at, CAST(generate_subscripts(parts, 1) - 1 AS INT) AS pos, unnest(parts) AS word
FROM (SELECT *, string_split(tag, ' ') AS parts FROM film_tags)
"""

# Number of distinct words over all tags.
TAG_VOCABULARY_SIZE_SQL = f"WITH {TAG_WORDS_CTE} SELECT COUNT(DISTINCT word) AS words FROM tag_words"

# The five most frequent tag words.
TAG_WORD_COUNT_SQL = f"""
WITH {TAG_WORDS_CTE},
counts AS (SELECT word, COUNT(*) AS occurrences FROM tag_words GROUP BY word)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY occurrences DESC, word) AS INT) AS position, word, occurrences
FROM counts ORDER BY occurrences DESC, word LIMIT 5
"""

# Per normalised tag (comma-separated parts, no-break spaces as spaces, runs
# of spaces collapsed, trimmed, lower case): distinct taggings, films, users.
TAG_POPULARITY_SQL = """
WITH parts AS (
    SELECT userid, movieid, unnest(string_split(tag, ',')) AS raw FROM film_tags
),
norm AS (
    SELECT DISTINCT userid, movieid, lower(trim(regexp_replace(replace(raw, chr(160), ' '), ' +', ' ', 'g'))) AS tag FROM parts
)
SELECT tag, COUNT(*) AS taggings, COUNT(DISTINCT movieid) AS films, COUNT(DISTINCT userid) AS users
FROM norm WHERE tag <> '' GROUP BY tag
"""

# Pairs of films of whose fans at least three in ten like both.
FILM_LIKED_TOGETHER_SQL = f"""
WITH {CURRENT_CTE},
likes AS (
    SELECT userid, movieid, COUNT(*) OVER (PARTITION BY movieid) AS fans FROM current_ratings WHERE rating >= 4
),
pairs AS (
    SELECT a.movieid AS movieid_a, b.movieid AS movieid_b, a.fans AS fans_a, b.fans AS fans_b, COUNT(*) AS common
    FROM likes a JOIN likes b ON a.userid = b.userid AND a.movieid < b.movieid
    WHERE a.fans >= 10 AND b.fans >= 10
    GROUP BY ALL
)
SELECT movieid_a, movieid_b, ta.title AS title_a, tb.title AS title_b, fans_a, fans_b, common,
       {half("common / (fans_a + fans_b - common)", 4)} AS overlap
FROM pairs LEFT JOIN film_titles ta ON ta.movieid = movieid_a LEFT JOIN film_titles tb ON tb.movieid = movieid_b
WHERE 10 * common >= 3 * (fans_a + fans_b - common)
"""
