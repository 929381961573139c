"""SQL (DuckDB dialect) stating what some jobs return, over the raw tables as views.

Each constant is named for what it computes; the test suite runs it in DuckDB
and compares it with the Spark job.
"""

# English catalog rows with lyrics: language lower-cased (not trimmed) equals 'en'.
ENGLISH_ROWS_WITH_LYRICS = """
SELECT * FROM song_catalog WHERE lower(language) = 'en' AND lyrics IS NOT NULL
"""

# Current vote per request and trimmed track key: latest valid (ts, event_id).
LATEST_VALID_VOTES = """
WITH ev AS (SELECT DISTINCT event_id, ts, query_id, track_key, vote FROM track_feedback),
valid AS (
  SELECT query_id, regexp_replace(track_key, '^\\s+|\\s+$', '', 'g') AS track_key, vote, ts, event_id
  FROM ev WHERE vote IN (1, -1))
SELECT query_id, track_key, arg_max(vote, (ts, event_id)) AS vote, max(ts) AS ts,
       arg_max(event_id, (ts, event_id)) AS event_id
FROM valid GROUP BY query_id, track_key
"""

# Feedback events whose vote is null or not a like/dislike, once per event id.
QUARANTINED_VOTES = """
SELECT DISTINCT event_id, query_id, regexp_replace(track_key, '^\\s+|\\s+$', '', 'g') AS track_key, vote,
       CASE WHEN vote IS NULL THEN 'null_vote' ELSE 'bad_vote' END AS reason
FROM track_feedback WHERE vote IS NULL OR vote NOT IN (1, -1)
"""

# Likes, dislikes and like rate per request over current votes.
VOTE_SUCCESS_RATE = """
WITH cur AS (""" + LATEST_VALID_VOTES + """)
SELECT query_id, count(*) FILTER (WHERE vote = 1) AS likes, count(*) FILTER (WHERE vote = -1) AS dislikes,
       (count(*) FILTER (WHERE vote = 1))::DOUBLE / count(*) AS rate
FROM cur GROUP BY query_id
"""

# Prompt routing: TF-IDF for lyric searches or 20+ words, sentence vectors otherwise.
PROMPT_ROUTES = """
WITH p AS (SELECT DISTINCT query_id, query_text, lyrics_mode FROM prompt_requests
           WHERE query_text IS NOT NULL AND regexp_matches(query_text, '[^\\s]')),
w AS (SELECT query_id, lyrics_mode,
             len(list_filter(regexp_split_to_array(query_text, '\\s+'), lambda x: x <> ''))::INT AS n_words FROM p)
SELECT query_id, n_words, CASE WHEN lyrics_mode OR n_words >= 20 THEN 'TFIDF_COSINE' ELSE 'SBERT_COSINE' END AS model
FROM w
"""

# Likes, dislikes and voting requests per UTC day over distinct valid events.
DAILY_VOTE_COUNTS = """
WITH ev AS (SELECT DISTINCT event_id, ts, query_id, track_key, vote FROM track_feedback WHERE vote IN (1, -1))
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) FILTER (WHERE vote = 1) AS likes,
       count(*) FILTER (WHERE vote = -1) AS dislikes, count(DISTINCT query_id) AS n_requests
FROM ev GROUP BY 1
"""

ORACLES = {
    "language_filter": ENGLISH_ROWS_WITH_LYRICS,
    "latest_feedback": LATEST_VALID_VOTES,
    "feedback_rejects": QUARANTINED_VOTES,
    "feedback_success_rate": VOTE_SUCCESS_RATE,
    "route_prompt": PROMPT_ROUTES,
    "daily_feedback_counts": DAILY_VOTE_COUNTS,
}


# White space as Python's str.isspace sees it (DuckDB's \s is ASCII only).
_WS = r"\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def _clean_text_sql(col: str) -> str:
    """DuckDB expression cleaning lyrics: tags, case, links, non-letters, spaces, stop words."""
    t = f"regexp_replace({col}, '(?i)\\[(chorus|verse|bridge|intro|outro|hook|pre-chorus|refrain)[^\\]\\n]*\\]', ' ', 'g')"
    t = f"lower({t})"
    t = f"regexp_replace({t}, '(http|www\\.)[^{_WS}]+', ' ', 'g')"
    t = f"regexp_replace({t}, '[^a-z''{_WS}]', ' ', 'g')"
    t = f"trim(regexp_replace({t}, '[{_WS}]+', ' ', 'g'))"
    return (f"array_to_string(list_filter(string_split({t}, ' '), "
            f"lambda w: w <> '' AND NOT list_contains(stops, w)), ' ')")


_CATALOG_COLS = ("track_id, track_name, track_artist, track_popularity, track_album_id, track_album_name, "
                 "track_album_release_date, playlist_name, playlist_id, playlist_genre, playlist_subgenre, lyrics, "
                 "language, danceability, energy, loudness, speechiness, acousticness, instrumentalness, liveness, "
                 "valence, tempo, key, mode")

# The clean catalog: English rows with lyrics, cleaned text of 60+ characters, numbered in raw-column order.
CLEAN_CATALOG = f"""
WITH kept AS (
  SELECT song_catalog.*, {_clean_text_sql('lyrics')} AS lyrics_clean
  FROM song_catalog, (SELECT list(word) AS stops FROM stop_words) sw
  WHERE lower(language) = 'en' AND lyrics IS NOT NULL),
longer AS (SELECT * FROM kept WHERE length(lyrics_clean) >= 60),
numbered AS (
  SELECT *, (row_number() OVER (ORDER BY {', '.join(c.strip() + ' ASC NULLS FIRST' for c in _CATALOG_COLS.split(','))}) - 1)::BIGINT AS row_idx
  FROM longer)
SELECT track_id, track_name, track_artist,
       CASE WHEN isnan(TRY_CAST(regexp_replace(track_popularity, '^[{_WS}]+|[{_WS}]+$', '', 'g') AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(regexp_replace(track_popularity, '^[{_WS}]+|[{_WS}]+$', '', 'g') AS DOUBLE) END
         AS track_popularity,
       track_album_id, track_album_name, track_album_release_date, playlist_name, playlist_id, playlist_genre,
       playlist_subgenre, lyrics, language, danceability, energy, loudness, speechiness, acousticness,
       instrumentalness, liveness, valence, tempo, key, mode, lyrics_clean, row_idx
FROM numbered
"""

# Each distinct raw lyric text with its cleaned form.
CLEANED_LYRICS = f"""
SELECT lyrics, {_clean_text_sql('lyrics')} AS lyrics_clean
FROM (SELECT DISTINCT lyrics FROM song_catalog WHERE lyrics IS NOT NULL), (SELECT list(word) AS stops FROM stop_words) sw
"""

# Distinct words of each clean row's lyrics, sorted, with the set size.
TOKEN_SETS = f"""
WITH c AS ({CLEAN_CATALOG})
SELECT row_idx, list_sort(list_distinct(list_filter(string_split(lyrics_clean, ' '), lambda w: w <> ''))) AS tokens,
       len(list_distinct(list_filter(string_split(lyrics_clean, ' '), lambda w: w <> '')))::INT AS n_tokens
FROM c
"""

# Playlists with at least five clean rows.
ELIGIBLE_PLAYLISTS = f"""
WITH c AS ({CLEAN_CATALOG})
SELECT playlist_id AS group_value, count(*) AS n_rows FROM c WHERE playlist_id IS NOT NULL
GROUP BY playlist_id HAVING count(*) >= 5
"""

# Most frequent genre per playlist (ties to the smallest; '' when no genre).
PLAYLIST_MAJORITY_GENRE = f"""
WITH c AS ({CLEAN_CATALOG}),
counts AS (SELECT playlist_id, playlist_genre, count(*) AS n FROM c
           WHERE playlist_id IS NOT NULL AND playlist_genre IS NOT NULL GROUP BY ALL),
best AS (SELECT playlist_id, arg_min(playlist_genre, (-n, playlist_genre)) AS label FROM counts GROUP BY playlist_id)
SELECT g.playlist_id AS group_value, coalesce(b.label, '') AS label
FROM (SELECT DISTINCT playlist_id FROM c WHERE playlist_id IS NOT NULL) g LEFT JOIN best b USING (playlist_id)
"""

# Seeded MD5 split of playlists with two or more rows: 20% test, 10% val, rest train.
PLAYLIST_SPLIT = f"""
WITH c AS ({CLEAN_CATALOG}),
g AS (SELECT playlist_id AS group_value FROM c WHERE playlist_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
r AS (SELECT group_value, row_number() OVER (ORDER BY md5('42|' || group_value), group_value) - 1 AS p,
             count(*) OVER () AS n FROM g)
SELECT group_value, CASE WHEN p < floor(n * 0.2) THEN 'test' WHEN p < floor(n * 0.2) + floor(n * 0.1) THEN 'val'
                         ELSE 'train' END AS split
FROM r
"""

# Ordered track pairs sharing playlists, with the first track's playlist count.
TRACK_PAIR_COUNTS = f"""
WITH c AS ({CLEAN_CATALOG}),
b AS (SELECT DISTINCT playlist_id, track_id FROM c WHERE playlist_id IS NOT NULL AND track_id IS NOT NULL),
s AS (SELECT track_id, count(*) AS track_support FROM b GROUP BY track_id)
SELECT x.track_id, y.track_id AS co_track_id, count(*) AS pair_count, any_value(s.track_support) AS track_support
FROM b x JOIN b y ON x.playlist_id = y.playlist_id AND x.track_id <> y.track_id JOIN s ON s.track_id = x.track_id
GROUP BY x.track_id, y.track_id
"""

# Each track's 50 most confident co-tracks.
TOP_CO_TRACKS = f"""
WITH p AS ({TRACK_PAIR_COUNTS}),
r AS (SELECT track_id, co_track_id, pair_count / track_support AS confidence,
             row_number() OVER (PARTITION BY track_id ORDER BY pair_count / track_support DESC, co_track_id) AS rule_rank
      FROM p)
SELECT track_id, co_track_id, confidence, rule_rank::INT AS rule_rank FROM r WHERE rule_rank <= 50
"""

# Exact median of each audio column, ignoring nulls and NaN.
AUDIO_COLUMN_MEDIANS = f"""
WITH c AS ({CLEAN_CATALOG}),
long AS (UNPIVOT (SELECT danceability, energy, loudness, speechiness, acousticness, instrumentalness, liveness,
                         valence, tempo, key, mode FROM c) ON COLUMNS(*) INTO NAME feature VALUE v)
SELECT feature, quantile_cont(v, 0.5) FILTER (WHERE NOT isnan(v)) AS median FROM long GROUP BY feature
"""

# Distinct picker labels per genre with the first non-null track id.
GENRE_LABELS = f"""
WITH c AS ({CLEAN_CATALOG})
SELECT playlist_genre AS genre, coalesce(track_name, '') || ' — ' || coalesce(track_artist, '') AS label,
       arg_min(track_id, row_idx) FILTER (WHERE track_id IS NOT NULL) AS track_id
FROM c WHERE playlist_genre IS NOT NULL GROUP BY 1, 2
"""

ORACLES.update({
    "clean_catalog": CLEAN_CATALOG,
    "clean_lyrics": CLEANED_LYRICS,
    "token_sets": TOKEN_SETS,
    "eligible_groups": ELIGIBLE_PLAYLISTS,
    "majority_label": PLAYLIST_MAJORITY_GENRE,
    "split_groups": PLAYLIST_SPLIT,
    "cooccurrence_counts": TRACK_PAIR_COUNTS,
    "association_rules": TOP_CO_TRACKS,
    "audio_medians": AUDIO_COLUMN_MEDIANS,
    "genre_catalog": GENRE_LABELS,
})

_ROW_TERM_COUNTS = f"""
c AS ({CLEAN_CATALOG}),
toks AS (SELECT row_idx, regexp_extract_all(lyrics_clean, '[a-z0-9_]{{2,}}') AS t FROM c),
terms AS (SELECT row_idx, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term
          FROM toks),
rc AS (SELECT row_idx, term, count(*) AS cnt FROM terms GROUP BY ALL),
stats AS (SELECT term, count(*) AS df, sum(cnt) AS cf FROM rc GROUP BY term HAVING count(*) >= 2),
top AS (SELECT * FROM stats ORDER BY cf DESC, term LIMIT 50000),
vocab AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id, df, cf::BIGINT AS cf,
                 ln((1 + (SELECT count(*) FROM c)) / (1 + df)) + 1 AS idf FROM top)
"""

# Unigram and bigram vocabulary: df >= 2, top 50,000 by total count, smoothed idf.
NGRAM_VOCABULARY = f"""
WITH {_ROW_TERM_COUNTS}
SELECT term, term_id, df, cf, idf FROM vocab
"""

# Raw vocabulary term counts per clean row.
ROW_TERM_COUNTS = f"""
WITH {_ROW_TERM_COUNTS}
SELECT row_idx, term_id, cnt AS count FROM rc JOIN vocab USING (term)
"""

# Unit-length TF-IDF weights per clean row.
ROW_TFIDF_WEIGHTS = f"""
WITH {_ROW_TERM_COUNTS},
raw AS (SELECT row_idx, term_id, cnt * idf AS w FROM rc JOIN vocab USING (term))
SELECT row_idx, term_id, w / sqrt(sum(w * w) OVER (PARTITION BY row_idx)) AS weight FROM raw
"""

ORACLES.update({
    "ngram_vocabulary": NGRAM_VOCABULARY,
    "bow_vectors": ROW_TERM_COUNTS,
    "tfidf_vectors": ROW_TFIDF_WEIGHTS,
})


def _ws_trim(col: str) -> str:
    return f"regexp_replace({col}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


_RESOLVED_BODY = f"""
k AS (SELECT lower({_ws_trim('track_name')}) || ' — ' || lower({_ws_trim('track_artist')}) AS lookup_key,
             min(row_idx) AS row_idx
      FROM c WHERE track_name IS NOT NULL AND track_artist IS NOT NULL GROUP BY 1),
r AS (SELECT query_id, any_value(seeds) AS seeds FROM seed_requests GROUP BY query_id),
s AS (SELECT query_id, unnest(range(len(coalesce(seeds, []))))::INT AS seed_pos, unnest(coalesce(seeds, [])) AS seed
      FROM r),
resolved AS (SELECT query_id, seed_pos, seed, k.row_idx FROM s JOIN k ON lower({_ws_trim('seed')}) = k.lookup_key)
"""

_RESOLVED = f"""
c AS ({CLEAN_CATALOG}),
{_RESOLVED_BODY}
"""

# Seed labels resolved to the first clean row with the same trimmed, lower-cased key.
RESOLVED_SEEDS = f"""
WITH {_RESOLVED}
SELECT query_id, seed_pos, seed, row_idx FROM resolved
"""

# Requests that cannot be answered: no seed resolves, or a blank prompt.
UNANSWERABLE_REQUESTS = f"""
WITH {_RESOLVED}
SELECT DISTINCT query_id, 'seed' AS kind, 'no_valid_seed' AS reason FROM seed_requests
WHERE query_id NOT IN (SELECT query_id FROM resolved)
UNION ALL
SELECT DISTINCT query_id, 'prompt' AS kind, 'empty_prompt' AS reason FROM prompt_requests
WHERE query_text IS NULL OR NOT regexp_matches(query_text, '[^{_WS}]')
"""

# Union of the resolved seeds' word sets per request.
SEED_WORD_UNION = f"""
WITH {_RESOLVED},
w AS (SELECT query_id, unnest(list_filter(string_split(lyrics_clean, ' '), lambda x: x <> '')) AS word
      FROM resolved JOIN c USING (row_idx))
SELECT query_id, list_sort(list_distinct(list(word))) AS tokens, len(list_distinct(list(word)))::INT AS n_tokens
FROM w GROUP BY query_id
"""

ORACLES.update({
    "resolve_seeds": RESOLVED_SEEDS,
    "request_rejects": UNANSWERABLE_REQUESTS,
    "seed_token_union": SEED_WORD_UNION,
})


_TFIDF_AND_SEEDS = f"""
{_ROW_TERM_COUNTS},
rawt AS (SELECT row_idx, term_id, cnt * idf AS w FROM rc JOIN vocab USING (term)),
tf AS (SELECT row_idx, term_id, w / sqrt(sum(w * w) OVER (PARTITION BY row_idx)) AS weight FROM rawt),
{_RESOLVED_BODY},
nseeds AS (SELECT query_id, count(*) AS n FROM resolved GROUP BY query_id),
prof AS (SELECT query_id, term_id, sum(weight) / any_value(n) AS weight
         FROM resolved JOIN tf USING (row_idx) JOIN nseeds USING (query_id) GROUP BY query_id, term_id)
"""

# Mean TF-IDF vector of each request's resolved seeds.
SEED_TFIDF_PROFILES = f"""
WITH {_TFIDF_AND_SEEDS}
SELECT query_id, term_id, weight FROM prof WHERE weight <> 0
"""

# Top 200 clean rows per request by cosine with the seed TF-IDF profile (ties by row_idx).
SEED_TFIDF_NEIGHBOURS = f"""
WITH {_TFIDF_AND_SEEDS},
pn AS (SELECT query_id, sqrt(sum(weight * weight)) AS n FROM prof GROUP BY query_id),
rn AS (SELECT row_idx, sqrt(sum(weight * weight)) AS n FROM tf GROUP BY row_idx),
dots AS (SELECT query_id, row_idx, sum(p.weight * t.weight) AS d FROM prof p JOIN tf t USING (term_id) GROUP BY ALL),
pairs AS (SELECT q.query_id, c.row_idx FROM (SELECT DISTINCT query_id FROM resolved) q, c),
sims AS (SELECT query_id, row_idx,
                CASE WHEN coalesce(pn.n, 0) = 0 OR coalesce(rn.n, 0) = 0 THEN 0.0
                     ELSE coalesce(d, 0.0) / (pn.n * rn.n) END AS text_sim
         FROM pairs LEFT JOIN dots USING (query_id, row_idx) LEFT JOIN pn USING (query_id) LEFT JOIN rn USING (row_idx)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(text_sim, 12) DESC, row_idx) AS cand_rank
           FROM sims)
SELECT query_id, row_idx, text_sim, cand_rank::INT AS cand_rank FROM ranked WHERE cand_rank <= 200
"""

ORACLES.update({
    "seed_tfidf_profiles": SEED_TFIDF_PROFILES,
    "knn_tfidf": SEED_TFIDF_NEIGHBOURS,
})

_CURRENT_VECTORS = f"""
valid AS (SELECT * FROM lyric_embeddings
          WHERE embedding IS NOT NULL AND len(embedding) = 64
            AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
            AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
cur AS (SELECT track_id, arg_max(embedding, (encoded_at, encoder)) AS e FROM valid GROUP BY track_id),
unit AS (SELECT track_id, list_transform(e, lambda x: CAST(x::DOUBLE / sqrt(list_sum(list_transform(e, lambda y: y::DOUBLE * y::DOUBLE))) AS FLOAT)) AS embedding
         FROM cur),
vec AS (SELECT c.row_idx, coalesce(u.embedding, list_transform(range(64), lambda i: 0::FLOAT)) AS embedding,
               u.embedding IS NOT NULL AS has_vector
        FROM c LEFT JOIN unit u USING (track_id))
"""

# Each clean row's latest valid lyric vector (unit length), or zeros.
CURRENT_LYRIC_VECTORS = f"""
WITH c AS ({CLEAN_CATALOG}), {_CURRENT_VECTORS}
SELECT row_idx, embedding, has_vector FROM vec
"""

# Top 200 clean rows per request by cosine with the mean seed lyric vector (ties by row_idx).
SEED_VECTOR_NEIGHBOURS = f"""
WITH c AS ({CLEAN_CATALOG}), {_CURRENT_VECTORS}, {_RESOLVED_BODY},
elems AS (SELECT query_id, unnest(range(64)) AS i, unnest(embedding) AS x FROM resolved JOIN vec USING (row_idx)),
means AS (SELECT query_id, i, avg(x::DOUBLE) AS m FROM elems GROUP BY query_id, i),
prof AS (SELECT query_id, list(m ORDER BY i) AS p FROM means GROUP BY query_id),
sims AS (SELECT query_id, row_idx,
                CASE WHEN list_dot_product(p, p) = 0 OR list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) = 0 THEN 0.0
                     ELSE list_dot_product(p, embedding::DOUBLE[]) /
                          (sqrt(list_dot_product(p, p)) * sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]))) END
                  AS text_sim
         FROM prof, vec),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(text_sim, 12) DESC, row_idx) AS cand_rank
           FROM sims)
SELECT query_id, row_idx, text_sim, cand_rank::INT AS cand_rank FROM ranked WHERE cand_rank <= 200
"""

# Top 200 clean rows per request by word-set Jaccard with the seeds' word union (ties by row_idx).
SEED_WORDSET_NEIGHBOURS = f"""
WITH c AS ({CLEAN_CATALOG}), {_RESOLVED_BODY},
rows_w AS (SELECT row_idx, list_distinct(list_filter(string_split(lyrics_clean, ' '), lambda x: x <> '')) AS w FROM c),
u AS (SELECT query_id, list_distinct(flatten(list(w))) AS uw FROM resolved JOIN rows_w USING (row_idx) GROUP BY query_id),
sims AS (SELECT query_id, row_idx,
                CASE WHEN len(list_distinct(uw || w)) = 0 THEN 0.0
                     ELSE len(list_intersect(uw, w))::DOUBLE / len(list_distinct(uw || w)) END AS text_sim
         FROM u, rows_w),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(text_sim, 12) DESC, row_idx) AS cand_rank
           FROM sims)
SELECT query_id, row_idx, text_sim, cand_rank::INT AS cand_rank FROM ranked WHERE cand_rank <= 200
"""

ORACLES.update({
    "current_lyric_vectors": CURRENT_LYRIC_VECTORS,
    "knn_dense_cosine": SEED_VECTOR_NEIGHBOURS,
    "knn_jaccard": SEED_WORDSET_NEIGHBOURS,
})

_AUDIO = ["danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness",
          "valence", "tempo", "key", "mode"]

# Median-filled, z-scored audio vector of each clean row (population deviation, 1 when constant).
AUDIO_ZSCORES = f"""
WITH c AS ({CLEAN_CATALOG}),
med AS (SELECT {', '.join(f'quantile_cont({a}, 0.5) FILTER (WHERE NOT isnan({a})) AS m_{a}' for a in _AUDIO)} FROM c),
f AS (SELECT row_idx, {', '.join(f'CASE WHEN {a} IS NULL OR isnan({a}) THEN m_{a} ELSE {a} END AS {a}' for a in _AUDIO)}
      FROM c, med),
st AS (SELECT {', '.join(f'avg({a}) AS a_{a}, stddev_pop({a}) AS s_{a}' for a in _AUDIO)} FROM f)
SELECT row_idx, [{', '.join(f'({a} - a_{a}) / CASE WHEN s_{a} = 0 THEN 1 ELSE s_{a} END' for a in _AUDIO)}] AS audio
FROM f, st
"""

ORACLES["audio_zscores"] = AUDIO_ZSCORES

# The 200 most confident rules overall.
TOP_RULES = f"""
WITH r AS ({TOP_CO_TRACKS})
SELECT track_id, co_track_id, confidence FROM r ORDER BY confidence DESC, track_id, co_track_id LIMIT 200
"""

# Each genre's four most popular distinct picker labels (nulls last, ties by row_idx).
POPULAR_LABELS = f"""
WITH c AS ({CLEAN_CATALOG}),
l AS (SELECT playlist_genre AS genre, coalesce(track_name, '') || ' — ' || coalesce(track_artist, '') AS label,
             row_idx, track_popularity FROM c WHERE playlist_genre IS NOT NULL),
firsts AS (SELECT genre, label, arg_min(track_popularity, (track_popularity IS NULL, -coalesce(track_popularity, 0), row_idx)) AS popularity,
                  min((track_popularity IS NULL, -coalesce(track_popularity, 0), row_idx)) AS k
           FROM l GROUP BY genre, label),
ranked AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY k) AS pos FROM firsts)
SELECT genre, pos::INT AS pos, label, popularity FROM ranked WHERE pos <= 4
"""

# Each valid prompt's unit-length TF-IDF weights over the catalog vocabulary.
PROMPT_TFIDF_WEIGHTS = f"""
WITH {_ROW_TERM_COUNTS},
p AS (SELECT query_id, any_value(query_text) AS query_text FROM prompt_requests GROUP BY query_id),
pc AS (SELECT query_id, {_clean_text_sql('query_text')} AS pclean
       FROM p, (SELECT list(word) AS stops FROM stop_words) sw
       WHERE query_text IS NOT NULL AND regexp_matches(query_text, '[^{_WS}]')),
pt AS (SELECT query_id, regexp_extract_all(pclean, '[a-z0-9_]{{2,}}') AS t FROM pc),
pterms AS (SELECT query_id, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term
           FROM pt),
pcnt AS (SELECT query_id, term, count(*) AS cnt FROM pterms GROUP BY ALL),
pw AS (SELECT query_id, term_id, cnt * idf AS w FROM pcnt JOIN vocab USING (term))
SELECT query_id, term_id, w / sqrt(sum(w * w) OVER (PARTITION BY query_id)) AS weight FROM pw
"""

ORACLES.update({
    "top_rules": TOP_RULES,
    "popular_per_genre": POPULAR_LABELS,
    "prompt_tfidf_vectors": PROMPT_TFIDF_WEIGHTS,
})

# Top 200 clean rows per request by cosine with the mean seed term-count vector (ties by row_idx).
SEED_COUNT_NEIGHBOURS = f"""
WITH {_ROW_TERM_COUNTS},
bow AS (SELECT row_idx, term_id, cnt::DOUBLE AS weight FROM rc JOIN vocab USING (term)),
{_RESOLVED_BODY},
nseeds AS (SELECT query_id, count(*) AS n FROM resolved GROUP BY query_id),
prof AS (SELECT query_id, term_id, sum(weight) / any_value(n) AS weight
         FROM resolved JOIN bow USING (row_idx) JOIN nseeds USING (query_id) GROUP BY query_id, term_id),
pn AS (SELECT query_id, sqrt(sum(weight * weight)) AS n FROM prof GROUP BY query_id),
rn AS (SELECT row_idx, sqrt(sum(weight * weight)) AS n FROM bow GROUP BY row_idx),
dots AS (SELECT query_id, row_idx, sum(p.weight * t.weight) AS d FROM prof p JOIN bow t USING (term_id) GROUP BY ALL),
pairs AS (SELECT q.query_id, c.row_idx FROM (SELECT DISTINCT query_id FROM resolved) q, c),
sims AS (SELECT query_id, row_idx,
                CASE WHEN coalesce(pn.n, 0) = 0 OR coalesce(rn.n, 0) = 0 THEN 0.0
                     ELSE coalesce(d, 0.0) / (pn.n * rn.n) END AS text_sim
         FROM pairs LEFT JOIN dots USING (query_id, row_idx) LEFT JOIN pn USING (query_id) LEFT JOIN rn USING (row_idx)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(text_sim, 12) DESC, row_idx) AS cand_rank
           FROM sims)
SELECT query_id, row_idx, text_sim, cand_rank::INT AS cand_rank FROM ranked WHERE cand_rank <= 200
"""

# Top 200 clean rows per request by 1 / (1 + Euclidean distance) to the mean seed lyric vector.
SEED_VECTOR_DISTANCE_NEIGHBOURS = f"""
WITH c AS ({CLEAN_CATALOG}), {_CURRENT_VECTORS}, {_RESOLVED_BODY},
elems AS (SELECT query_id, unnest(range(64)) AS i, unnest(embedding) AS x FROM resolved JOIN vec USING (row_idx)),
means AS (SELECT query_id, i, avg(x::DOUBLE) AS m FROM elems GROUP BY query_id, i),
prof AS (SELECT query_id, list(m ORDER BY i) AS p FROM means GROUP BY query_id),
sims AS (SELECT query_id, row_idx,
                1.0 / (1.0 + sqrt(list_sum(list_transform(range(64), lambda i: (p[i + 1] - embedding[i + 1]::DOUBLE) ** 2))))
                  AS text_sim
         FROM prof, vec),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(text_sim, 12) DESC, row_idx) AS cand_rank
           FROM sims)
SELECT query_id, row_idx, text_sim, cand_rank::INT AS cand_rank FROM ranked WHERE cand_rank <= 200
"""

ORACLES.update({
    "knn_bow": SEED_COUNT_NEIGHBOURS,
    "knn_dense_euclidean": SEED_VECTOR_DISTANCE_NEIGHBOURS,
})

_SEED_AUDIO_PROFILES = f"""
z AS ({AUDIO_ZSCORES}),
r AS ({RESOLVED_SEEDS}),
ael AS (SELECT query_id, unnest(range(11)) AS i, unnest(audio) AS x FROM r JOIN z USING (row_idx)),
ame AS (SELECT query_id, i, avg(x) AS m FROM ael GROUP BY query_id, i),
ap AS (SELECT query_id, list(m ORDER BY i) AS p FROM ame GROUP BY query_id)
"""

# Audio cosine of each sentence-vector candidate with its request's mean seed audio vector.
CANDIDATE_AUDIO_SIMILARITY = f"""
WITH k AS ({SEED_VECTOR_NEIGHBOURS}), {_SEED_AUDIO_PROFILES}
SELECT k.query_id, k.row_idx,
       CASE WHEN list_dot_product(p, p) = 0 OR list_dot_product(audio, audio) = 0 THEN 0.0
            ELSE list_dot_product(p, audio) / (sqrt(list_dot_product(p, p)) * sqrt(list_dot_product(audio, audio))) END
         AS audio_sim
FROM k JOIN ap USING (query_id) JOIN z USING (row_idx)
"""

# Mean seed lyric vector and mean seed audio vector of each request.
SEED_DENSE_PROFILES = f"""
WITH {_SEED_AUDIO_PROFILES},
v AS ({CURRENT_LYRIC_VECTORS}),
tel AS (SELECT query_id, unnest(range(64)) AS i, unnest(embedding) AS x FROM r JOIN v USING (row_idx)),
tme AS (SELECT query_id, i, avg(x::DOUBLE) AS m FROM tel GROUP BY query_id, i),
tp AS (SELECT query_id, list(m ORDER BY i) AS text_profile FROM tme GROUP BY query_id),
n AS (SELECT query_id, count(*)::INT AS n_seeds FROM r GROUP BY query_id)
SELECT query_id, n_seeds, text_profile, p AS audio_profile FROM n JOIN tp USING (query_id) JOIN ap USING (query_id)
"""

ORACLES.update({
    "audio_similarity": CANDIDATE_AUDIO_SIMILARITY,
    "seed_dense_profiles": SEED_DENSE_PROFILES,
})

# Text weight per request from seed coherence: squared length of the mean unit vector, lyrics vs audio.
SEED_COHERENCE_ALPHA = f"""
WITH {_SEED_AUDIO_PROFILES},
v AS ({CURRENT_LYRIC_VECTORS}),
tu AS (SELECT query_id, embedding, sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS nrm
       FROM r JOIN v USING (row_idx)),
tel AS (SELECT query_id, nrm, unnest(range(64)) AS i, unnest(embedding) AS x FROM tu),
tme AS (SELECT query_id, i, avg(CASE WHEN nrm = 0 THEN 0.0 ELSE x::DOUBLE / nrm END) AS m FROM tel GROUP BY query_id, i),
tc AS (SELECT query_id, sum(m * m) AS t FROM tme GROUP BY query_id),
au AS (SELECT query_id, audio, sqrt(list_dot_product(audio, audio)) AS nrm FROM r JOIN z USING (row_idx)),
ael2 AS (SELECT query_id, nrm, unnest(range(11)) AS i, unnest(audio) AS x FROM au),
ame2 AS (SELECT query_id, i, avg(CASE WHEN nrm = 0 THEN 0.0 ELSE x / nrm END) AS m FROM ael2 GROUP BY query_id, i),
ac AS (SELECT query_id, sum(m * m) AS a FROM ame2 GROUP BY query_id),
n AS (SELECT query_id, count(*) AS n FROM r GROUP BY query_id)
SELECT query_id,
       CASE WHEN n < 2 OR t + a <= 0 THEN 0.8 ELSE least(0.9, greatest(0.2, t / (t + a))) END AS alpha,
       t AS text_coherence, a AS audio_coherence
FROM n JOIN tc USING (query_id) JOIN ac USING (query_id)
"""

ORACLES["auto_alpha"] = SEED_COHERENCE_ALPHA


def _canonical_sql(name: str, artist: str) -> str:
    """DuckDB canonical key of a title and artist (word boundaries are ASCII in DuckDB)."""
    t = f"regexp_replace(lower({name}), '^[{_WS}]+|[{_WS}]+$', '', 'g')"
    t = f"regexp_replace({t}, '\\([^)\\n]*\\)|\\[[^\\]\\n]*\\]', ' ', 'g')"
    t = f"regexp_replace({t}, '[{_WS}]*-[^\\n]*$', ' ')"
    t = f"regexp_replace({t}, '\\b(remaster(ed)?|mix|version|edit|mono|stereo|live|feat|featuring)\\b', ' ', 'g')"
    t = f"regexp_replace({t}, '[^a-z0-9{_WS}]', ' ', 'g')"
    t = f"regexp_replace(regexp_replace({t}, '[{_WS}]+', ' ', 'g'), '^ | $', '', 'g')"
    a = f"regexp_replace(lower({artist}), '^[{_WS}]+|[{_WS}]+$', '', 'g')"
    a = f"regexp_replace(regexp_replace({a}, '\\b(feat|featuring)\\b[^\\n]*$', ' '), '^[{_WS}]+|[{_WS}]+$', '', 'g')"
    a = f"regexp_replace({a}, '[^a-z0-9{_WS}]', ' ', 'g')"
    a = f"regexp_replace(regexp_replace({a}, '[{_WS}]+', ' ', 'g'), '^ | $', '', 'g')"
    return f"{t} || '|' || {a}"


# Display label, lookup key and canonical key of each clean row.
TRACK_KEYS = f"""
WITH c AS ({CLEAN_CATALOG})
SELECT row_idx,
       CASE WHEN track_name IS NULL OR track_artist IS NULL THEN NULL ELSE track_name || ' — ' || track_artist END AS label,
       CASE WHEN track_name IS NULL OR track_artist IS NULL THEN NULL
            ELSE lower({_ws_trim('track_name')}) || ' — ' || lower({_ws_trim('track_artist')}) END AS lookup_key,
       CASE WHEN track_name IS NULL OR track_artist IS NULL THEN NULL
            ELSE {_canonical_sql('track_name', 'track_artist')} END AS canonical_key
FROM c
"""

ORACLES["track_keys"] = TRACK_KEYS

# Sentence-vector candidates minus rows that are, or share a key or trimmed track id with, a resolved seed.
CANDIDATES_WITHOUT_SEEDS = f"""
WITH k AS ({SEED_VECTOR_NEIGHBOURS}), r AS ({RESOLVED_SEEDS}), tk AS ({TRACK_KEYS}), c AS ({CLEAN_CATALOG}),
keyed AS (SELECT tk.*, nullif({_ws_trim('c.track_id')}, '') AS tid FROM tk JOIN c USING (row_idx)),
sk AS (SELECT r.query_id, keyed.* FROM r JOIN keyed USING (row_idx))
SELECT k.query_id, k.row_idx, k.text_sim, k.cand_rank
FROM k JOIN keyed x USING (row_idx)
WHERE NOT EXISTS (SELECT 1 FROM sk WHERE sk.query_id = k.query_id AND (sk.row_idx = k.row_idx
      OR sk.lookup_key = x.lookup_key OR sk.canonical_key = x.canonical_key OR sk.tid = x.tid))
"""

ORACLES["exclude_seeds"] = CANDIDATES_WITHOUT_SEEDS

# Strongest rule confidence from any resolved seed's track to each co-track.
SEED_RULE_SCORES = f"""
WITH r AS ({RESOLVED_SEEDS}), c AS ({CLEAN_CATALOG}), rules AS ({TOP_CO_TRACKS})
SELECT r.query_id, rules.co_track_id, max(rules.confidence) AS confidence
FROM r JOIN c USING (row_idx) JOIN rules ON rules.track_id = c.track_id
GROUP BY r.query_id, rules.co_track_id
"""

# TF-IDF cosine and word-set Jaccard of every pair of resolved seed positions of a request.
SEED_PAIR_SIMILARITY = f"""
WITH r AS ({RESOLVED_SEEDS}), tf AS ({ROW_TFIDF_WEIGHTS}), c AS ({CLEAN_CATALOG}),
w AS (SELECT row_idx, list_distinct(list_filter(string_split(lyrics_clean, ' '), lambda x: x <> '')) AS ws FROM c),
n AS (SELECT row_idx, sqrt(sum(weight * weight)) AS nrm FROM tf GROUP BY row_idx),
pairs AS (SELECT a.query_id, a.seed_pos AS pos_a, b.seed_pos AS pos_b, a.row_idx AS row_a, b.row_idx AS row_b
          FROM r a JOIN r b ON a.query_id = b.query_id AND a.seed_pos < b.seed_pos),
dots AS (SELECT p.query_id, p.pos_a, p.pos_b, sum(ta.weight * tb.weight) AS d
         FROM pairs p JOIN tf ta ON ta.row_idx = p.row_a JOIN tf tb ON tb.row_idx = p.row_b AND tb.term_id = ta.term_id
         GROUP BY ALL)
SELECT p.query_id, p.pos_a, p.pos_b, p.row_a, p.row_b,
       CASE WHEN coalesce(na.nrm, 0) * coalesce(nb.nrm, 0) = 0 THEN 0.0 ELSE coalesce(d.d, 0.0) / (na.nrm * nb.nrm) END
         AS tfidf_cosine,
       CASE WHEN len(list_distinct(wa.ws || wb.ws)) = 0 THEN 0.0
            ELSE len(list_intersect(wa.ws, wb.ws))::DOUBLE / len(list_distinct(wa.ws || wb.ws)) END AS jaccard
FROM pairs p LEFT JOIN dots d USING (query_id, pos_a, pos_b)
LEFT JOIN n na ON na.row_idx = p.row_a LEFT JOIN n nb ON nb.row_idx = p.row_b
JOIN w wa ON wa.row_idx = p.row_a JOIN w wb ON wb.row_idx = p.row_b
"""

ORACLES.update({
    "seed_association_scores": SEED_RULE_SCORES,
    "pair_similarity": SEED_PAIR_SIMILARITY,
})
