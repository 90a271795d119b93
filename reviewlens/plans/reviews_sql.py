"""Reference SQL (DuckDB dialect) for the review jobs, over the raw ``review_lines`` table.

Each constant states independently what its job returns, and the tests compare the Spark job
with it. The statements tokenise the concatenated text the way the original job did, so they
also check that tokenising per review gives the same counts.
"""

# Clean rows of every review file: headers dropped per file, naive comma split, short lines
# quarantined as ('NONE', NULL, NULL, NULL, NULL). A WITH-list fragment.
CLEAN_REVIEWS_CTE = r"""
review_file_lines AS (
  SELECT file_path, line_no, value, landed_at,
         string_split(file_path, '/')[-1] AS fname,
         string_split(file_path, '/')[-2] AS month
  FROM review_lines
  WHERE ends_with(string_split(file_path, '/')[-1], 'reviews.csv.gz')
    AND length(string_split(file_path, '/')[-1]) > 14
),
file_headers AS (
  SELECT file_path, min(value) AS header FROM review_file_lines WHERE line_no = 1 GROUP BY file_path
),
body_lines AS (
  SELECT l.* FROM review_file_lines l LEFT JOIN file_headers h USING (file_path)
  WHERE h.header IS NULL OR l.value IS DISTINCT FROM h.header
),
parsed_lines AS (
  SELECT file_path, line_no, month,
         CASE WHEN len(f) >= 6 THEN left(fname, length(fname) - 15) ELSE 'NONE' END AS location,
         CASE WHEN len(f) >= 6 THEN f[1] END AS listing_id,
         CASE WHEN len(f) >= 6 THEN f[3] END AS date,
         CASE WHEN len(f) >= 6 THEN f[5] END AS reviewer_name,
         CASE WHEN len(f) >= 6 THEN ' ' || array_to_string(f[6:], ' ') END AS comments
  FROM (SELECT *, string_split(value, ',') AS f FROM body_lines)
),
clean_reviews AS (
  SELECT location, listing_id, date, reviewer_name, comments FROM parsed_lines
)
"""

# The default summary: five most used words per listing.
TOP_WORDS_SQL = "WITH " + CLEAN_REVIEWS_CTE + r""",
docs AS (SELECT listing_id, min(location) AS area, string_agg(comments, ' ') AS body
         FROM clean_reviews WHERE listing_id IS NOT NULL GROUP BY listing_id),
tokens AS (SELECT listing_id, area,
                  unnest(string_split(regexp_replace(coalesce(body, ''), '[^a-zA-Z0-9 -]', '', 'g'), ' ')) AS word
           FROM docs),
ranked AS (SELECT listing_id, area, word,
                  row_number() OVER (PARTITION BY listing_id ORDER BY count(*) DESC, word) AS rn
           FROM tokens WHERE word <> '' GROUP BY listing_id, area, word)
SELECT listing_id, area, string_agg(word, ',' ORDER BY rn) AS most_frequent_used_words
FROM ranked WHERE rn <= 5 GROUP BY listing_id, area
"""

# The original job's summary: rarest tokens first, empty tokens and quarantine included.
TOP_WORDS_LITERAL_SQL = "WITH " + CLEAN_REVIEWS_CTE + r""",
docs AS (SELECT listing_id, min(location) AS area,
                coalesce(string_agg(comments, ' '), '') AS body
         FROM clean_reviews GROUP BY listing_id),
tokens AS (SELECT listing_id, area,
                  unnest(string_split(regexp_replace(body, '[^a-zA-Z0-9 -]', '', 'g'), ' ')) AS word
           FROM docs),
ranked AS (SELECT listing_id, area, word,
                  row_number() OVER (PARTITION BY listing_id ORDER BY count(*), word) AS rn
           FROM tokens GROUP BY listing_id, area, word)
SELECT listing_id, area, string_agg(word, ',' ORDER BY rn) AS most_frequent_used_words
FROM ranked WHERE rn <= 5 GROUP BY listing_id, area
"""

WORD_COUNTS_SQL = "WITH " + CLEAN_REVIEWS_CTE + r""",
docs AS (SELECT listing_id, min(location) AS area, string_agg(comments, ' ') AS body
         FROM clean_reviews WHERE listing_id IS NOT NULL GROUP BY listing_id),
tokens AS (SELECT listing_id, area,
                  unnest(string_split(regexp_replace(coalesce(body, ''), '[^a-zA-Z0-9 -]', '', 'g'), ' ')) AS word
           FROM docs)
SELECT listing_id, area, word, count(*) AS cnt FROM tokens WHERE word <> ''
GROUP BY listing_id, area, word
"""

LISTING_AREA_SQL = "WITH " + CLEAN_REVIEWS_CTE + r"""
SELECT listing_id, min(location) AS area, count(DISTINCT location) AS n_locations,
       count(*) AS n_rows
FROM clean_reviews WHERE listing_id IS NOT NULL GROUP BY listing_id
"""

CONCAT_COMMENTS_SQL = "WITH " + CLEAN_REVIEWS_CTE + r"""
SELECT listing_id,
       coalesce(string_agg(comments, ' ' ORDER BY comments), '') AS all_comments
FROM clean_reviews GROUP BY listing_id
"""

TOP_WORDS_BY_AREA_SQL = "WITH " + CLEAN_REVIEWS_CTE + r""",
tokens AS (SELECT location,
                  unnest(string_split(regexp_replace(comments, '[^a-zA-Z0-9 -]', '', 'g'), ' ')) AS word
           FROM clean_reviews WHERE location <> 'NONE' AND comments IS NOT NULL),
ranked AS (SELECT location, word,
                  row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, word) AS rn
           FROM tokens WHERE word <> '' GROUP BY location, word)
SELECT location, string_agg(word, ',' ORDER BY rn) AS words FROM ranked WHERE rn <= 10
GROUP BY location
"""

DISTINCTIVE_WORDS_SQL = "WITH " + CLEAN_REVIEWS_CTE + r""",
docs AS (SELECT listing_id, min(location) AS area, string_agg(comments, ' ') AS body
         FROM clean_reviews WHERE listing_id IS NOT NULL GROUP BY listing_id),
tokens AS (SELECT listing_id, area,
                  unnest(string_split(regexp_replace(coalesce(body, ''), '[^a-zA-Z0-9 -]', '', 'g'), ' ')) AS word
           FROM docs),
wc AS (SELECT listing_id, area, word, count(*) AS cnt FROM tokens WHERE word <> ''
       GROUP BY listing_id, area, word),
n AS (SELECT count(DISTINCT listing_id) AS n FROM wc),
df AS (SELECT word, count(*) AS df FROM wc GROUP BY word),
scored AS (SELECT wc.listing_id, wc.area, wc.word, wc.cnt * ln(n.n::DOUBLE / df.df) AS score
           FROM wc JOIN df USING (word) CROSS JOIN n),
ranked AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY score DESC, word) AS rn
           FROM scored WHERE score > 0)
SELECT listing_id, area, string_agg(word, ',' ORDER BY rn) AS words,
       max(score) AS top_score
FROM ranked WHERE rn <= 5 GROUP BY listing_id, area
"""

DROP_HEADER_LINES_SQL = "WITH " + CLEAN_REVIEWS_CTE + r"""
SELECT file_path, line_no, value FROM body_lines
"""

PARSE_REVIEW_LINES_SQL = "WITH " + CLEAN_REVIEWS_CTE + r"""
SELECT file_path, line_no, location, listing_id, date, reviewer_name, comments FROM parsed_lines
"""

QUARANTINE_REPORT_SQL = "WITH " + CLEAN_REVIEWS_CTE + r"""
SELECT l.file_path, left(any_value(l.fname), length(any_value(l.fname)) - 15) AS location,
       count(*) AS n_lines,
       count(*) FILTER (WHERE l.value = h.header) AS n_header,
       count(*) FILTER (WHERE l.value IS DISTINCT FROM h.header AND len(string_split(l.value, ',')) >= 6) AS n_valid,
       count(*) FILTER (WHERE l.value IS DISTINCT FROM h.header AND len(string_split(l.value, ',')) < 6) AS n_quarantined
FROM review_file_lines l LEFT JOIN file_headers h USING (file_path)
GROUP BY l.file_path
"""

HEADER_VARIANTS_SQL = "WITH " + CLEAN_REVIEWS_CTE + r"""
SELECT header, count(*) AS n_files,
       header = 'listing_id,id,date,reviewer_id,reviewer_name,comments' AS standard
FROM file_headers GROUP BY header
"""

LATE_REVIEW_FILES_SQL = "WITH " + CLEAN_REVIEWS_CTE + r"""
SELECT file_path, left(any_value(fname), length(any_value(fname)) - 15) AS location,
       any_value(month) AS snapshot_month, max(landed_at) AS landed_at, count(*) AS n_lines
FROM review_file_lines
WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY file_path
HAVING max(landed_at) >= (date_trunc('quarter', strptime(any_value(month) || '-01', '%Y-%m-%d'))
                          + INTERVAL 6 MONTH)::TIMESTAMP AT TIME ZONE 'UTC'
"""

CLEAN_REVIEWS_SQL = "WITH " + CLEAN_REVIEWS_CTE + r"""
SELECT location, listing_id, date, reviewer_name, comments FROM clean_reviews
"""

PREVIEW_ROWS_SQL = "WITH " + CLEAN_REVIEWS_CTE + r"""
SELECT location, listing_id, date, reviewer_name, comments FROM clean_reviews
ORDER BY location NULLS FIRST, listing_id NULLS FIRST,
         date NULLS FIRST, reviewer_name NULLS FIRST,
         comments NULLS FIRST
LIMIT 20
"""

# Quarterly ingestion for the newest quarter with snapshot folders: the months of the
# quarter that holds the newest valid month folder of a review file.
INGEST_LATEST_QUARTER_SQL = "WITH " + CLEAN_REVIEWS_CTE + r""",
newest AS (SELECT date_trunc('quarter', strptime(max(month) || '-01', '%Y-%m-%d')) AS q
           FROM review_file_lines WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')),
months AS (SELECT strftime(q + to_months(i), '%Y-%m') AS month
           FROM newest, range(0, 3) t(i))
SELECT location, listing_id, date, reviewer_name, comments FROM parsed_lines
WHERE month IN (SELECT month FROM months)
"""

SELECT_LATEST_QUARTER_FILES_SQL = "WITH " + CLEAN_REVIEWS_CTE + r""",
newest AS (SELECT date_trunc('quarter', strptime(max(month) || '-01', '%Y-%m-%d')) AS q
           FROM review_file_lines WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')),
months AS (SELECT strftime(q + to_months(i), '%Y-%m') AS month
           FROM newest, range(0, 3) t(i))
SELECT file_path, any_value(month) AS snapshot_month,
       left(any_value(fname), length(any_value(fname)) - 15) AS location, count(*) AS n_lines
FROM review_file_lines WHERE month IN (SELECT month FROM months) GROUP BY file_path
"""

# Row counts of the three stages: all clean rows, the default summary and the event table.
CHECK_NON_EMPTY_SQL = r"""
WITH """ + CLEAN_REVIEWS_CTE.strip() + r""",
summary_rows AS (
  SELECT DISTINCT listing_id FROM (
    SELECT listing_id,
           unnest(string_split(regexp_replace(comments, '[^a-zA-Z0-9 -]', '', 'g'), ' ')) AS word
    FROM clean_reviews WHERE listing_id IS NOT NULL AND comments IS NOT NULL)
  WHERE word <> ''
),
stages AS (
  SELECT 'clean_reviews' AS stage, (SELECT count(*) FROM clean_reviews) AS n_rows
  UNION ALL SELECT 'word_summary', (SELECT count(*) FROM summary_rows)
  UNION ALL SELECT 'events', (SELECT count(*) FROM market_csv_lines) + (SELECT count(*) FROM market_json_lines)
)
SELECT stage, n_rows, n_rows > 0 AS ok FROM stages
"""

# Ten most used words per location with exact counts and rank.
TOP_WORD_COUNTS_BY_LOCATION_SQL = "WITH " + CLEAN_REVIEWS_CTE + r""",
tokens AS (SELECT location,
                  unnest(string_split(regexp_replace(comments, '[^a-zA-Z0-9 -]', '', 'g'), ' ')) AS word
           FROM clean_reviews WHERE location <> 'NONE' AND comments IS NOT NULL),
ranked AS (SELECT location, word, count(*) AS est_count,
                  row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, word) AS rank
           FROM tokens WHERE word <> '' GROUP BY location, word)
SELECT location, word, est_count, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
"""
