"""DuckDB statements that state, independently of Spark, what each job returns.

They read views named ``movies``, ``credits`` and ``movie_changes`` and are
used by the test-suite to check the Spark jobs row for row.
"""

from __future__ import annotations

from marquee.functions.sql_text import mean, rdiv, total, with_catalog

M = 1_000_000

CLEAN_MOVIES_SQL = """
SELECT movie_id, budget, genres_raw, coalesce(homepage, '') AS homepage, keywords_raw,
       original_language, original_title, coalesce(overview, '') AS overview, popularity,
       production_companies_raw, production_countries_raw, release_date, revenue,
       CAST(runtime AS DECIMAL(6,1)) AS runtime, spoken_languages_raw, status,
       coalesce(tagline, '') AS tagline, title, vote_average, vote_count
FROM movies
"""

DERIVE_ROI_PROFIT_SQL = with_catalog("SELECT movie_id, budget, revenue, roi, profit FROM pm")

BUILD_GENRES_SQL = with_catalog("SELECT genre_id, genre_name FROM genres")

BUILD_MOVIE_GENRES_SQL = with_catalog("SELECT movie_id, genre_id FROM mg")

MOVIE_GENRE_FACTS_SQL = with_catalog("""
SELECT movie_id, genre_id, genre_name, title, budget, revenue, roi, profit, vote_average,
       vote_count, release_date
FROM gr
""")

TABLE_ROW_COUNTS_SQL = """
SELECT 'movies' AS table_name, count(*) AS row_count FROM movies
UNION ALL SELECT 'credits', count(*) FROM credits
"""

NULL_ZERO_AUDIT_SQL = """
SELECT count(*) AS total_movies,
       count(*) FILTER (WHERE budget = 0) AS zero_budget,
       count(*) FILTER (WHERE revenue = 0) AS zero_revenue,
       count(*) FILTER (WHERE budget > 0 AND revenue > 0) AS usable_for_roi,
       count(*) FILTER (WHERE overview IS NULL) AS null_overview,
       count(*) FILTER (WHERE tagline IS NULL) AS null_tagline,
       count(*) FILTER (WHERE release_date IS NULL) AS null_release_date,
       count(*) FILTER (WHERE runtime IS NULL) AS null_runtime,
       count(*) FILTER (WHERE original_language IS NULL) AS null_language
FROM movies
"""

LIST_GENRES_SQL = with_catalog("SELECT genre_id, genre_name FROM genres ORDER BY genre_name, genre_id")

COUNT_GENRE_MAPPINGS_SQL = with_catalog("SELECT count(*) AS total_mappings FROM mg")

ROI_SPOT_CHECK_SQL = with_catalog("""
SELECT movie_id, title, budget, revenue, profit, roi FROM pm
WHERE roi IS NOT NULL ORDER BY roi DESC, movie_id LIMIT 10
""")

DERIVED_COVERAGE_SQL = with_catalog(
    "SELECT count(*) AS total, count(roi) AS has_roi, count(profit) AS has_profit FROM pm")

TOP_GROSSING_SQL = f"""
SELECT movie_id, title, {rdiv('revenue', M, 1, 20)} AS revenue_millions,
       {rdiv('budget', M, 1, 20)} AS budget_millions, vote_average
FROM movies WHERE revenue > 0 ORDER BY revenue DESC, movie_id LIMIT 10
"""

GENRE_RATINGS_SQL = with_catalog(f"""
SELECT genre_name, count(*) AS total_movies, {mean('vote_average', 2, 6, scale=1)} AS avg_rating,
       {mean('vote_count', 0, 14)} AS avg_votes
FROM gr WHERE vote_count > 100 GROUP BY genre_name
ORDER BY avg_rating DESC NULLS FIRST, genre_name
""")

RELEASES_PER_YEAR_SQL = f"""
SELECT CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS movies_released,
       {mean('vote_average', 2, 6, scale=1)} AS avg_rating
FROM movies WHERE release_date >= DATE '1995-01-01' GROUP BY 1 ORDER BY 1 DESC
"""

TOP_PROFIT_SQL = with_catalog(f"""
SELECT movie_id, title, {rdiv('budget', M, 1, 20)} AS budget_millions,
       {rdiv('revenue', M, 1, 20)} AS revenue_millions, {rdiv('profit', M, 1, 20)} AS profit_millions, roi
FROM pm WHERE profit IS NOT NULL ORDER BY profit DESC, movie_id LIMIT 10
""")

TOP_ROI_SQL = with_catalog(f"""
SELECT movie_id, title, {rdiv('budget', M, 2, 20)} AS budget_millions,
       {rdiv('revenue', M, 2, 20)} AS revenue_millions, roi
FROM pm WHERE roi IS NOT NULL AND budget >= 1000000 ORDER BY roi DESC, movie_id LIMIT 10
""")

GENRE_POPULARITY_SQL = with_catalog(f"""
SELECT genre_name, count(*) AS total_movies, {mean('roi', 2, 16, scale=4)} AS avg_roi,
       {mean('vote_average', 2, 6, scale=1)} AS avg_rating
FROM gr GROUP BY genre_name ORDER BY total_movies DESC, genre_name
""")

LANGUAGE_DISTRIBUTION_SQL = f"""
SELECT original_language, count(*) AS total_movies, {mean('vote_average', 2, 6, scale=1)} AS avg_rating
FROM movies GROUP BY original_language
ORDER BY total_movies DESC, original_language ASC NULLS LAST LIMIT 10
"""

MOST_VOTED_SQL = """
SELECT movie_id, title, vote_count, vote_average, CAST(year(release_date) AS INTEGER) AS year
FROM movies ORDER BY vote_count DESC NULLS FIRST, movie_id LIMIT 10
"""

_RANKED = f"""
ranked AS (
  SELECT genre_name, movie_id, title, {rdiv('revenue', M, 1, 20)} AS revenue_millions,
         CAST(rank() OVER (PARTITION BY genre_name ORDER BY revenue DESC) AS INTEGER) AS rank_in_genre
  FROM gr WHERE revenue > 0
)"""

REVENUE_RANK_IN_GENRE_SQL = with_catalog(f"""
, {_RANKED.strip()}
SELECT * FROM ranked ORDER BY genre_name, rank_in_genre, movie_id LIMIT 40
""")

TOP_REVENUE_PER_GENRE_SQL = with_catalog(f"""
, {_RANKED.strip()}
SELECT * FROM ranked WHERE rank_in_genre <= 10
""")

RUNNING_REVENUE_BY_YEAR_SQL = f"""
WITH y AS (
  SELECT CAST(year(release_date) AS INTEGER) AS year, sum(CAST(revenue AS HUGEINT)) AS t
  FROM movies WHERE release_date IS NOT NULL AND revenue > 0 GROUP BY 1
)
SELECT year, {rdiv('t', M, 1, 24)} AS yearly_revenue_millions,
       {rdiv('sum(t) OVER (ORDER BY year)', M, 1, 24)} AS running_total_millions
FROM y ORDER BY year
"""

_DECILES = f"""
WITH s AS (SELECT movie_id, title, vote_average, vote_count FROM movies WHERE vote_count > {{votes}}),
r AS (
  SELECT *, rank() OVER (ORDER BY vote_average ASC NULLS LAST) - 1 AS below,
         count(*) OVER () AS n,
         CAST(ntile(10) OVER (ORDER BY vote_average ASC NULLS LAST, movie_id) AS INTEGER) AS decile
  FROM s
)
SELECT movie_id, title, vote_average, vote_count,
       CASE WHEN n = 1 THEN CAST(0 AS DECIMAL(4,1)) ELSE {rdiv('100 * below', 'n - 1', 1, 4)} END
         AS rating_percentile,
       decile
FROM r
"""

RATING_PERCENTILES_SQL = _DECILES.replace("{votes}", "500") + \
    "ORDER BY vote_average DESC NULLS FIRST, movie_id LIMIT 20"

RATING_DECILES_ALL_SQL = _DECILES.replace("{votes}", "500")

DIRECTOR_ROI_SQL = with_catalog(f"""
SELECT crew.name AS director_name, count(*) AS total_films, {mean('roi', 2, 16, scale=4)} AS avg_roi,
       {mean('vote_average', 2, 6, scale=1)} AS avg_rating,
       {total('revenue', M, 1, 24)} AS total_revenue_millions
FROM crew JOIN pm ON crew.movie_id = pm.movie_id
WHERE crew.job = 'Director' AND pm.roi IS NOT NULL
GROUP BY crew.name HAVING count(*) >= 3
ORDER BY avg_roi DESC NULLS FIRST, director_name LIMIT 15
""")

GENRE_REVENUE_SHARE_SQL = with_catalog(f"""
, t AS (SELECT genre_name, sum(CAST(revenue AS HUGEINT)) AS total FROM gr WHERE revenue > 0 GROUP BY 1)
SELECT genre_name, {rdiv('total', 10 ** 9, 2, 24)} AS revenue_billions,
       {rdiv('total * 100', 'sum(total) OVER ()', 2, 7)} AS revenue_share_pct
FROM t ORDER BY revenue_billions DESC NULLS FIRST, genre_name
""")

ABOVE_GENRE_ROI_SQL = with_catalog(f"""
, st AS (SELECT genre_id, sum(roi) AS s, count(*) AS c FROM gr WHERE roi IS NOT NULL GROUP BY 1)
SELECT movie_id, title, genre_name, roi, {rdiv('s * 10000', 'c * 10000', 2, 16)} AS genre_avg_roi,
       {rdiv('(roi * c - s) * 10000', 'c * 10000', 2, 16)} AS roi_above_average
FROM gr JOIN st USING (genre_id)
WHERE roi IS NOT NULL AND roi * c > s
ORDER BY roi_above_average DESC, movie_id, genre_id LIMIT 15
""")

YOY_REVENUE_GROWTH_SQL = f"""
WITH y AS (
  SELECT CAST(year(release_date) AS INTEGER) AS yr, {total('CAST(revenue AS HUGEINT)', M, 1, 24)} AS revenue_millions
  FROM movies WHERE release_date IS NOT NULL AND revenue > 0
    AND year(release_date) BETWEEN 1990 AND 2016 GROUP BY 1
), l AS (SELECT *, lag(revenue_millions) OVER (ORDER BY yr) AS prev_year_revenue FROM y)
SELECT yr, revenue_millions, prev_year_revenue,
       {rdiv('(revenue_millions - prev_year_revenue) * 1000', 'prev_year_revenue * 10', 1, 24)} AS yoy_growth_pct
FROM l ORDER BY yr
"""

TOP_ACTORS_SQL = with_catalog(f"""
SELECT actor_name, count(*) AS total_films, {total('revenue', M, 1, 24)} AS total_revenue_millions,
       {mean('revenue', 1, 24, divisor=M)} AS avg_revenue_millions
FROM castm JOIN movies m ON castm.movie_id = m.movie_id
WHERE m.revenue > 0 AND castm.billing_order < 3
GROUP BY actor_name HAVING count(*) >= 5
ORDER BY total_revenue_millions DESC NULLS FIRST, actor_name LIMIT 15
""")

MID_BUDGET_GENRE_ROI_SQL = with_catalog(f"""
SELECT genre_name, count(*) AS films_in_range, {mean('roi', 2, 16, scale=4)} AS avg_roi,
       {mean('profit', 1, 24, divisor=M)} AS avg_profit_millions,
       {mean('vote_average', 2, 6, scale=1)} AS avg_rating
FROM gr WHERE budget BETWEEN 50000000 AND 150000000 AND roi IS NOT NULL
GROUP BY genre_name HAVING count(*) >= 5 ORDER BY avg_roi DESC NULLS FIRST, genre_name
""")

RELIABLE_DIRECTORS_SQL = with_catalog(f"""
SELECT crew.name AS director_name, count(*) AS total_films,
       {mean('vote_average', 2, 6, scale=1)} AS avg_rating, {mean('roi', 2, 16, scale=4)} AS avg_roi,
       {total('revenue', M, 1, 24)} AS career_revenue_millions
FROM crew JOIN pm ON crew.movie_id = pm.movie_id
WHERE crew.job = 'Director' AND pm.roi IS NOT NULL AND pm.vote_count > 200
GROUP BY crew.name
HAVING count(*) >= 3 AND sum(roi) > 2 * count(roi) AND sum(vote_average) > 7 * count(vote_average)
ORDER BY avg_rating DESC NULLS FIRST, director_name LIMIT 10
""")

RELEASE_MONTH_PERFORMANCE_SQL = with_catalog(f"""
SELECT rpad(strftime(release_date, '%m - %B'), 14, ' ') AS release_month, count(*) AS total_releases,
       {mean('revenue', 1, 24, divisor=M)} AS avg_revenue_millions,
       {mean('roi', 2, 16, scale=4)} AS avg_roi, {mean('vote_average', 2, 6, scale=1)} AS avg_rating
FROM pm WHERE release_date IS NOT NULL AND roi IS NOT NULL GROUP BY 1 ORDER BY 1
""")

RATING_BAND_COMPARISON_SQL = f"""
WITH b AS (
  SELECT *, ntile(10) OVER (ORDER BY vote_average ASC NULLS LAST, movie_id) AS decile
  FROM movies WHERE vote_count > 200 AND budget > 0 AND runtime > 0
)
SELECT CASE WHEN decile = 10 THEN 'Top 10%' ELSE 'Bottom 10%' END AS rating_band,
       count(*) AS total_films, {mean('vote_average', 2, 6, scale=1)} AS avg_rating,
       {mean('budget', 1, 24, divisor=M)} AS avg_budget_millions,
       {mean('runtime', 1, 10, scale=1)} AS avg_runtime_mins
FROM b WHERE decile IN (1, 10) GROUP BY decile ORDER BY decile DESC
"""

HIDDEN_GEMS_SQL = with_catalog(f"""
SELECT movie_id, title, CAST(year(release_date) AS INTEGER) AS year,
       {rdiv('budget', M, 2, 20)} AS budget_millions, {rdiv('revenue', M, 1, 20)} AS revenue_millions,
       roi, vote_average, genre_name
FROM gr WHERE budget BETWEEN 1000000 AND 10000000 AND roi > 10 AND vote_average > 6.5
ORDER BY roi DESC, movie_id, genre_id LIMIT 15
""")

DECADE_TRENDS_SQL = with_catalog(f"""
SELECT CAST(year(release_date) - year(release_date) % 10 AS INTEGER) AS decade, count(*) AS total_films,
       {mean('revenue', 1, 24, divisor=M)} AS avg_revenue_millions,
       {mean('budget', 1, 24, divisor=M)} AS avg_budget_millions,
       {mean('vote_average', 2, 6, scale=1)} AS avg_rating, {mean('roi', 2, 16, scale=4)} AS avg_roi
FROM pm WHERE release_date IS NOT NULL AND revenue > 0 AND budget > 0 GROUP BY 1 ORDER BY 1
""")

DIRECTOR_CREDITS_SQL = with_catalog(
    "SELECT DISTINCT movie_id, name AS director_name FROM crew WHERE job = 'Director'")

CAST_CREDITS_SQL = with_catalog("SELECT DISTINCT movie_id, actor_name, billing_order FROM castm")

_FILMS = "films AS (SELECT DISTINCT ON (movie_id) * FROM pm)"

DIRECTOR_CAREER_SUMMARY_SQL = with_catalog(f"""
, {_FILMS}, dc AS (SELECT DISTINCT movie_id, name AS director_name FROM crew WHERE job = 'Director')
SELECT director_name, count(*) AS films, count(roi) AS films_with_roi, {mean('roi', 2, 16, scale=4)} AS avg_roi,
       {mean('CASE WHEN vote_count > 0 THEN vote_average END', 2, 6, scale=1)} AS avg_rating,
       {total('revenue', M, 1, 24)} AS total_revenue_millions,
       CAST(min(year(release_date)) AS INTEGER) AS first_year, CAST(max(year(release_date)) AS INTEGER) AS last_year
FROM dc JOIN films USING (movie_id) GROUP BY director_name
""")

ACTOR_CAREER_SUMMARY_SQL = with_catalog(f"""
, {_FILMS}, pf AS (SELECT actor_name, movie_id, bool_or(billing_order = 0) AS lead FROM castm GROUP BY 1, 2)
SELECT actor_name, count(*) AS films, count(*) FILTER (WHERE lead) AS lead_roles,
       {total('revenue', M, 1, 24)} AS total_revenue_millions,
       {mean('CASE WHEN vote_count > 0 THEN vote_average END', 2, 6, scale=1)} AS avg_rating
FROM pf JOIN films USING (movie_id) GROUP BY actor_name
""")

ACTOR_DIRECTOR_COLLABORATIONS_SQL = with_catalog("""
, a AS (SELECT DISTINCT movie_id, actor_name FROM castm),
d AS (SELECT DISTINCT movie_id, name AS director_name FROM crew WHERE job = 'Director')
SELECT actor_name, director_name, count(*) AS films FROM a JOIN d USING (movie_id)
GROUP BY 1, 2 HAVING count(*) >= 2
""")

CREW_JOB_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM credits),
e AS (SELECT movie_id, unnest(from_json(crew_raw, '[{"name":"VARCHAR","job":"VARCHAR"}]')) AS x FROM c)
SELECT x.job AS job, count(*) AS credits, count(DISTINCT movie_id) AS films, count(DISTINCT x.name) AS people
FROM e GROUP BY x.job
"""

GENRE_YEAR_SUMMARY_SQL = with_catalog(f"""
SELECT genre_name, CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS films,
       coalesce({total('CASE WHEN revenue > 0 THEN revenue END', M, 1, 24)}, CAST(0 AS DECIMAL(24,1))) AS revenue_millions,
       {mean('CASE WHEN vote_count > 0 THEN vote_average END', 2, 6, scale=1)} AS avg_rating,
       count(roi) AS films_with_roi
FROM gr WHERE release_date IS NOT NULL GROUP BY 1, 2
""")

LANGUAGE_GENRE_SUMMARY_SQL = with_catalog(f"""
, g AS (
  SELECT original_language, genre_name, count(*) AS films,
         {mean('CASE WHEN vote_count > 0 THEN vote_average END', 2, 6, scale=1)} AS avg_rating
  FROM gr WHERE release_date IS NOT NULL GROUP BY 1, 2)
SELECT original_language, genre_name, films, avg_rating,
       {rdiv('films * 100', 'sum(films) OVER (PARTITION BY original_language)', 2, 7)} AS share_pct
FROM g
""")

GENRE_PAIR_COOCCURRENCE_SQL = with_catalog("""
, pairs AS (SELECT a.genre_id AS genre_a, b.genre_id AS genre_b, count(*) AS films
            FROM mg a JOIN mg b ON a.movie_id = b.movie_id AND a.genre_id < b.genre_id GROUP BY 1, 2),
per AS (SELECT genre_id, count(*) AS f FROM mg GROUP BY 1)
SELECT genre_a, genre_b, ga.genre_name AS name_a, gb.genre_name AS name_b, films,
       CAST(films AS DOUBLE) / (pa.f + pb.f - films) AS jaccard
FROM pairs JOIN per pa ON pa.genre_id = genre_a JOIN per pb ON pb.genre_id = genre_b
JOIN genres ga ON ga.genre_id = genre_a JOIN genres gb ON gb.genre_id = genre_b
""")

ORPHAN_CREDITS_CHECK_SQL = """
SELECT 'movie_without_credits' AS issue, movie_id FROM (SELECT DISTINCT movie_id FROM movies)
WHERE movie_id NOT IN (SELECT movie_id FROM credits)
UNION ALL
SELECT 'credits_without_movie', movie_id FROM (SELECT DISTINCT movie_id FROM credits)
WHERE movie_id NOT IN (SELECT movie_id FROM movies)
"""

DUPLICATE_MOVIE_ROWS_SQL = """
SELECT 'movies' AS table_name, movie_id, count(*) AS copies,
       count(DISTINCT md5(CAST(m AS VARCHAR))) = 1 AS identical
FROM movies m GROUP BY movie_id HAVING count(*) >= 2
UNION ALL
SELECT 'credits', movie_id, count(*), count(DISTINCT md5(CAST(c AS VARCHAR))) = 1
FROM credits c GROUP BY movie_id HAVING count(*) >= 2
"""

VALID_EVENTS = """
ev AS (SELECT DISTINCT ON (change_id) * FROM movie_changes),
rules AS (
  SELECT change_id, movie_id, unnest(list_filter([
    CASE WHEN change_type IS NULL OR change_type NOT IN ('update', 'delete') THEN 'bad_type' END,
    CASE WHEN change_type = 'delete' AND NOT (budget IS NULL AND revenue IS NULL AND runtime IS NULL
      AND release_date IS NULL AND status IS NULL AND vote_average IS NULL AND vote_count IS NULL
      AND popularity IS NULL) THEN 'delete_with_values' END,
    CASE WHEN change_type = 'update' AND budget IS NULL AND revenue IS NULL AND runtime IS NULL
      AND release_date IS NULL AND status IS NULL AND vote_average IS NULL AND vote_count IS NULL
      AND popularity IS NULL THEN 'empty_update' END,
    CASE WHEN budget < 0 OR revenue < 0 OR runtime < 0 OR vote_count < 0 THEN 'negative_value' END,
    CASE WHEN vote_average < 0 OR vote_average > 10 THEN 'rating_out_of_range' END,
    CASE WHEN received_at < changed_at THEN 'received_before_change' END], lambda x: x IS NOT NULL)) AS reason
  FROM ev),
valid AS (SELECT * FROM ev WHERE change_id NOT IN (SELECT change_id FROM rules))
"""

VALIDATE_MOVIE_CHANGES_SQL = f"WITH {VALID_EVENTS.strip()}\nSELECT change_id, movie_id, reason FROM rules"

LATE_CHANGE_REPORT_SQL = """
WITH ev AS (SELECT DISTINCT ON (change_id) * FROM movie_changes)
SELECT change_id, movie_id, changed_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM ev WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000
"""

TRENDING_MOVIES_DAILY_SQL = f"""
WITH {VALID_EVENTS.strip()},
d AS (SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day, movie_id, count(*) AS events FROM valid GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY events DESC, movie_id) AS INTEGER) AS day_rank FROM d)
SELECT day, movie_id, events, day_rank FROM r WHERE day_rank <= 10
"""

_LATEST = "arg_max({f}, (changed_at, change_id)) FILTER (WHERE change_type = 'update' AND {f} IS NOT NULL) AS {f}"
_FIELDS = ["budget", "revenue", "runtime", "release_date", "status", "vote_average", "vote_count",
           "popularity"]

APPLY_MOVIE_CHANGES_SQL = f"""
WITH {VALID_EVENTS.strip()},
cat AS (SELECT DISTINCT ON (movie_id) * FROM movies),
lat AS (SELECT movie_id, bool_or(change_type = 'delete') AS deleted,
        {", ".join(_LATEST.format(f=f) for f in _FIELDS)} FROM valid GROUP BY movie_id)
SELECT cat.movie_id, coalesce(lat.budget, cat.budget) AS budget, genres_raw, homepage, keywords_raw,
       original_language, original_title, overview, coalesce(lat.popularity, cat.popularity) AS popularity,
       production_companies_raw, production_countries_raw,
       coalesce(lat.release_date, cat.release_date) AS release_date,
       coalesce(lat.revenue, cat.revenue) AS revenue, coalesce(lat.runtime, cat.runtime) AS runtime,
       spoken_languages_raw, coalesce(lat.status, cat.status) AS status, tagline, title,
       coalesce(lat.vote_average, cat.vote_average) AS vote_average,
       coalesce(lat.vote_count, cat.vote_count) AS vote_count
FROM cat LEFT JOIN lat ON cat.movie_id = lat.movie_id WHERE NOT coalesce(lat.deleted, false)
"""

_SNAPSHOT_FIELDS = ["budget", "revenue", "release_date", "status", "vote_average", "vote_count"]

MONTHLY_CATALOG_SNAPSHOTS_SQL = f"""
WITH {VALID_EVENTS.strip()},
cat AS (SELECT DISTINCT ON (movie_id) * FROM movies),
dates AS (SELECT DISTINCT date_trunc('month', received_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH AS d FROM valid),
snap AS (SELECT d AT TIME ZONE 'UTC' AS as_of FROM dates),
lat AS (SELECT as_of, movie_id, bool_or(change_type = 'delete') AS deleted,
        {", ".join(_LATEST.format(f=f) for f in _SNAPSHOT_FIELDS)}
        FROM snap JOIN valid ON received_at < as_of GROUP BY ALL)
SELECT snap.as_of, cat.movie_id, {", ".join(f"coalesce(lat.{f}, cat.{f}) AS {f}" for f in _SNAPSHOT_FIELDS)}
FROM snap CROSS JOIN cat LEFT JOIN lat ON lat.as_of = snap.as_of AND lat.movie_id = cat.movie_id
WHERE NOT coalesce(lat.deleted, false)
"""

COMPACT_CHANGE_LOG_SQL = f"""
WITH {VALID_EVENTS.strip()},
lat AS (SELECT movie_id, bool_or(change_type = 'delete') AS deleted, max(changed_at) AS last_changed_at,
        {", ".join(_LATEST.format(f=f) for f in _FIELDS)} FROM valid GROUP BY movie_id)
SELECT movie_id, deleted, {", ".join(f"CASE WHEN NOT deleted THEN {f} END AS {f}" for f in _FIELDS)}, last_changed_at
FROM lat
"""

MOVIE_CHANGE_HISTORY_SQL = f"""
WITH {VALID_EVENTS.strip()},
k AS (SELECT movie_id, changed_at, max(change_id) AS change_id FROM valid
      WHERE change_type = 'update' AND vote_count IS NOT NULL GROUP BY 1, 2)
SELECT k.movie_id, k.changed_at AS valid_from,
       lead(k.changed_at) OVER (PARTITION BY k.movie_id ORDER BY k.changed_at) AS valid_to,
       v.vote_count, v.vote_average, k.change_id
FROM k JOIN valid v ON v.change_id = k.change_id
"""

SIMILAR_MOVIES_BY_KEYWORDS_SQL = f"""
WITH k AS (
  SELECT DISTINCT movie_id, CAST(e.id AS INTEGER) AS kw
  FROM (SELECT movie_id, unnest(from_json(keywords_raw, '[{{"id":"VARCHAR"}}]')) AS e
        FROM movies WHERE keywords_raw IS NOT NULL)
  WHERE e.id IS NOT NULL
),
sz AS (SELECT movie_id, count(*) AS n FROM k GROUP BY 1),
sh AS (SELECT a.movie_id AS movie_id_a, b.movie_id AS movie_id_b, count(*) AS shared
       FROM k a JOIN k b ON a.kw = b.kw AND a.movie_id < b.movie_id GROUP BY 1, 2)
SELECT movie_id_a, movie_id_b, CAST(shared AS INTEGER) AS shared,
       {rdiv('shared', 'sa.n + sb.n - shared', 4, 5)} AS jaccard
FROM sh JOIN sz sa ON sa.movie_id = movie_id_a JOIN sz sb ON sb.movie_id = movie_id_b
WHERE 2 * shared >= sa.n + sb.n - shared
"""

_CLEAN_PREPARED = f"""
SELECT movie_id, budget, genres_raw, coalesce(homepage, '') AS homepage, keywords_raw,
       original_language, original_title, coalesce(overview, '') AS overview, popularity,
       production_companies_raw, production_countries_raw, release_date, revenue,
       CAST(runtime AS DECIMAL(6,1)) AS runtime, spoken_languages_raw, status,
       coalesce(tagline, '') AS tagline, title, vote_average, vote_count,
       CASE WHEN budget > 0 AND revenue > 0 THEN {rdiv('revenue', 'budget', 4, 12)} END AS roi,
       CASE WHEN budget > 0 AND revenue > 0 THEN revenue - budget END AS profit
"""

SETUP_AND_CLEAN_CATALOG_SQL = _CLEAN_PREPARED + "FROM movies"

REFRESH_PREPARED_CATALOG_SQL = f"WITH merged AS ({APPLY_MOVIE_CHANGES_SQL.strip()})\n" + \
    _CLEAN_PREPARED + "FROM merged"

DEDUPLICATE_RAW_EXPORTS_SQL = """
WITH mv AS (SELECT movie_id, count(*) AS c FROM movies m GROUP BY movie_id, m),
cv AS (SELECT movie_id, count(*) AS c FROM credits c GROUP BY movie_id, c)
SELECT 'movies' AS table_name, movie_id, sum(c) AS input_rows, count(*) AS distinct_rows,
       CASE WHEN count(*) = 1 THEN 'kept' ELSE 'quarantined' END AS outcome
FROM mv GROUP BY movie_id
UNION ALL
SELECT 'credits', movie_id, sum(c), count(*), CASE WHEN count(*) = 1 THEN 'kept' ELSE 'quarantined' END
FROM cv GROUP BY movie_id
"""

APPEND_GENRES_IDEMPOTENT_SQL = with_catalog("""
SELECT 'genres' AS target, count(*) AS first_run_rows, CAST(0 AS BIGINT) AS second_run_rows,
       count(*) AS final_rows FROM genres
UNION ALL
SELECT 'movie_genres', count(*), 0, count(*) FROM mg
""")

VALIDATE_JSON_COLUMNS_SQL = """
WITH checks AS (
  SELECT 'movies' AS table_name, movie_id, 'genres_raw' AS column_name, genres_raw AS raw_value FROM movies
  UNION ALL SELECT 'credits', movie_id, 'cast_raw', cast_raw FROM credits
  UNION ALL SELECT 'credits', movie_id, 'crew_raw', crew_raw FROM credits
)
SELECT table_name, movie_id, column_name, raw_value FROM checks
WHERE raw_value IS NOT NULL AND NOT coalesce(
  json_valid(raw_value) AND json_type(raw_value) = 'ARRAY'
  AND list_bool_and(list_transform(json_extract(raw_value, '$[*]'), lambda e: json_type(e) = 'OBJECT'))
  IS NOT FALSE, false)
"""

BUDGET_BAND_ROI_SQL = with_catalog(f"""
, b AS (
  SELECT *, CASE WHEN budget >= 150000001 THEN 5 WHEN budget >= 50000000 THEN 4
                 WHEN budget >= 10000000 THEN 3 WHEN budget >= 1000000 THEN 2 ELSE 1 END AS band_order
  FROM pm WHERE roi IS NOT NULL)
SELECT CASE band_order WHEN 1 THEN 'under 1M' WHEN 2 THEN '1M-10M' WHEN 3 THEN '10M-50M'
                       WHEN 4 THEN '50M-150M' ELSE 'over 150M' END AS budget_band,
       count(*) AS films, {mean('roi', 2, 16, scale=4)} AS avg_roi,
       {mean('profit', 1, 24, divisor=M)} AS avg_profit_millions,
       {mean('vote_average', 2, 6, scale=1)} AS avg_rating,
       {rdiv('count(*) FILTER (WHERE profit < 0) * 100', 'count(*)', 2, 7)} AS loss_share_pct
FROM b GROUP BY band_order ORDER BY band_order
""")

RELEASE_COMPETITION_SQL = with_catalog(f"""
, {_FILMS}, e AS (SELECT movie_id, genre_id, release_date, greatest(coalesce(budget, 0), 0) AS budget
                  FROM films JOIN mg USING (movie_id) WHERE release_date IS NOT NULL)
SELECT e.movie_id, e.genre_id, e.release_date, count(r.movie_id) AS rivals,
       coalesce({total('r.budget', M, 1, 24)}, CAST(0 AS DECIMAL(24,1))) AS rival_budget_millions
FROM e LEFT JOIN e r ON r.genre_id = e.genre_id AND r.movie_id <> e.movie_id
  AND r.release_date BETWEEN e.release_date - 7 AND e.release_date + 7
GROUP BY ALL
""")

_CUBE_SIDES = [(d, c, g) for d in ("decade", "NULL") for c in ("country", "NULL") for g in ("genre_name", "NULL")]

BOX_OFFICE_CUBE_SQL = with_catalog(f"""
, {_FILMS},
c AS (SELECT DISTINCT movie_id, x.iso_3166_1 AS country FROM (
        SELECT movie_id, unnest(from_json(production_countries_raw, '[{{"iso_3166_1":"VARCHAR"}}]')) AS x FROM movies)
      WHERE x.iso_3166_1 IS NOT NULL),
g AS (SELECT DISTINCT movie_id, genre_name FROM mg JOIN genres USING (genre_id)),
f AS (SELECT movie_id, revenue, roi, year(release_date) - year(release_date) % 10 AS decade, country, genre_name
      FROM films LEFT JOIN c USING (movie_id) LEFT JOIN g USING (movie_id)),
cells AS ({" UNION ALL ".join(f"""
  SELECT DISTINCT CAST({d} AS INTEGER) AS decade, CAST({c} AS VARCHAR) AS country, CAST({g} AS VARCHAR) AS genre_name,
         movie_id, revenue, roi FROM f
  WHERE {" AND ".join(["true", *(f"{x} IS NOT NULL" for x in (d, c, g) if x != "NULL")])}""" for d, c, g in _CUBE_SIDES)})
SELECT decade, country, genre_name, count(*) AS films,
       coalesce({total('CASE WHEN revenue > 0 THEN revenue END', M, 1, 24)}, CAST(0 AS DECIMAL(24,1))) AS revenue_millions,
       {mean('roi', 2, 16, scale=4)} AS avg_roi
FROM cells GROUP BY ALL
""")

STUDIO_MARKET_SHARE_SQL = f"""
WITH e AS (
  SELECT movie_id, revenue, year(release_date) AS y, CAST(x.id AS BIGINT) AS company_id, x.name AS name FROM (
    SELECT *, unnest(from_json(production_companies_raw, '[{{"id":"VARCHAR","name":"VARCHAR"}}]')) AS x FROM movies)
  WHERE x.id IS NOT NULL),
names AS (SELECT company_id, min(name) AS company_name FROM e GROUP BY 1),
s AS (SELECT company_id, CAST(y AS INTEGER) AS release_year, count(*) AS films, sum(revenue) AS revenue
      FROM (SELECT DISTINCT movie_id, revenue, y, company_id FROM e WHERE revenue > 0 AND y IS NOT NULL) GROUP BY 1, 2),
t AS (SELECT release_year, sum(revenue) AS total FROM s GROUP BY 1)
SELECT company_id, release_year, company_name, films, {rdiv('revenue', M, 1, 24)} AS revenue_millions,
       {rdiv('revenue * 100', 'total', 2, 7)} AS share_pct,
       CAST(1 + (SELECT count(*) FROM s o WHERE o.release_year = s.release_year AND o.revenue > s.revenue) AS INTEGER) AS rank_in_year
FROM s JOIN t USING (release_year) JOIN names USING (company_id)
"""

DIRECTOR_TRACK_RECORD_SQL = with_catalog(f"""
, {_FILMS}, p AS (
  SELECT DISTINCT name AS director_name, movie_id, release_date, roi FROM crew JOIN films USING (movie_id)
  WHERE job = 'Director' AND release_date IS NOT NULL AND roi IS NOT NULL),
n AS (SELECT *, row_number() OVER w AS film_number, lag(release_date) OVER w AS d, lag(roi) OVER w AS r,
             sum(roi) OVER w AS total FROM p WINDOW w AS (PARTITION BY director_name ORDER BY release_date, movie_id))
SELECT director_name, movie_id, CAST(film_number AS INTEGER) AS film_number, release_date, roi,
       CAST(release_date - d AS INTEGER) AS days_since_previous, CAST(roi - r AS DECIMAL(13,4)) AS roi_change,
       {rdiv('total * 10000', 'film_number * 10000', 2, 16)} AS avg_roi_so_far
FROM n
""")

_FIGURES = f"""count(*) AS films,
       coalesce({total('CASE WHEN revenue > 0 THEN revenue END', M, 1, 24)}, CAST(0 AS DECIMAL(24,1))) AS revenue_millions,
       {mean('roi', 2, 16, scale=4)} AS avg_roi"""

REFRESH_GENRE_DASHBOARD_SQL = with_catalog(f"""
, {_FILMS}, merged AS ({APPLY_MOVIE_CHANGES_SQL.strip()}),
later AS (SELECT movie_id, revenue, CASE WHEN budget > 0 AND revenue > 0 THEN {rdiv('revenue', 'budget', 4, 12)} END AS roi
          FROM merged),
b AS (SELECT genre_id, {_FIGURES} FROM films JOIN mg USING (movie_id) GROUP BY 1),
a AS (SELECT genre_id, {_FIGURES} FROM later JOIN mg USING (movie_id) GROUP BY 1)
SELECT genre_id, genre_name, b.films AS films_before, coalesce(a.films, 0) AS films_after,
       b.revenue_millions AS revenue_millions_before,
       coalesce(a.revenue_millions, CAST(0 AS DECIMAL(24,1))) AS revenue_millions_after,
       b.avg_roi AS avg_roi_before, a.avg_roi AS avg_roi_after
FROM b JOIN genres USING (genre_id) LEFT JOIN a USING (genre_id)
""")

BUILD_FILM_DOCUMENTS_SQL = """
WITH m AS (SELECT DISTINCT ON (movie_id) * FROM movies), c AS (SELECT DISTINCT ON (movie_id) * FROM credits),
billed AS (SELECT movie_id, x.name AS name, min(CAST(x."order" AS INTEGER)) AS place
           FROM (SELECT movie_id, unnest(from_json(cast_raw, '[{"name":"VARCHAR","order":"VARCHAR"}]')) AS x FROM c)
           WHERE x.name IS NOT NULL GROUP BY 1, 2),
actors AS (SELECT movie_id, list(name ORDER BY place NULLS LAST, name) AS actors FROM billed GROUP BY 1),
directors AS (SELECT movie_id, list(DISTINCT x.name ORDER BY x.name) AS directors
              FROM (SELECT movie_id, unnest(from_json(crew_raw, '[{"name":"VARCHAR","job":"VARCHAR"}]')) AS x FROM c)
              WHERE x.name IS NOT NULL AND x.job = 'Director' GROUP BY 1)
SELECT movie_id, title, CAST(year(release_date) AS INTEGER) AS release_year, """ + ", ".join(f"""
       coalesce(list_sort(list_distinct(list_transform(from_json({column}, '[{{"name":"VARCHAR"}}]'), lambda x: x.name))), [])
       AS {name}""" for column, name in (("genres_raw", "genres"), ("keywords_raw", "keywords"),
                                         ("production_companies_raw", "companies"))) + """,
       coalesce(directors, []) AS directors, coalesce(actors, []) AS actors
FROM m LEFT JOIN directors USING (movie_id) LEFT JOIN actors USING (movie_id)
"""
