"""Reference SQL (DuckDB dialect) for the snapshot-history jobs.

These statements read a view ``quoted_reviews`` with the columns of
``parse_reviews_quoted(..., with_snapshot=True)`` (file_path, line_no, location, listing_id,
review_id, date, reviewer_id, reviewer_name, comments, snapshot_month, landed_at), plus the
raw ``review_lines`` table for the list of review files. Tests fill the view from an
independent sequential parse of the files.
"""

LATEST_CTE = r"""
latest AS (
  SELECT review_id,
         arg_max(listing_id, (snapshot_month, landed_at, file_path, line_no)) AS listing_id,
         arg_max(location, (snapshot_month, landed_at, file_path, line_no)) AS location,
         arg_max(date, (snapshot_month, landed_at, file_path, line_no)) AS date,
         arg_max(reviewer_id, (snapshot_month, landed_at, file_path, line_no)) AS reviewer_id,
         arg_max(reviewer_name, (snapshot_month, landed_at, file_path, line_no)) AS reviewer_name,
         arg_max(comments, (snapshot_month, landed_at, file_path, line_no)) AS comments,
         max(snapshot_month) AS snapshot_month,
         min(snapshot_month) AS first_snapshot_month,
         count(DISTINCT file_path) AS n_files
  FROM quoted_reviews WHERE review_id IS NOT NULL GROUP BY review_id
)
"""

UPSERT_LATEST_REVIEWS_SQL = "WITH " + LATEST_CTE + "SELECT * FROM latest"

LISTING_REVIEW_STATS_SQL = "WITH " + LATEST_CTE + r"""
SELECT listing_id, count(*) AS n_reviews, count(DISTINCT reviewer_id) AS n_reviewers,
       min(date) AS first_review, max(date) AS last_review, count(DISTINCT location) AS n_locations
FROM latest WHERE listing_id IS NOT NULL GROUP BY listing_id
"""

REVIEWER_ACTIVITY_SQL = "WITH " + LATEST_CTE + r"""
SELECT reviewer_id, count(*) AS n_reviews, count(DISTINCT listing_id) AS n_listings,
       count(DISTINCT location) AS n_locations, min(date) AS first_review, max(date) AS last_review,
       count(DISTINCT reviewer_name) AS names
FROM latest WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id
"""

REVIEW_VOLUME_BY_MONTH_SQL = "WITH " + LATEST_CTE + r""",
m AS (SELECT location, strftime(date, '%Y-%m') AS month, count(*) AS n_reviews,
             count(DISTINCT listing_id) AS n_listings
      FROM latest WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT *, sum(n_reviews) OVER (PARTITION BY location ORDER BY month) AS cum_reviews FROM m
"""

COMMENT_LENGTH_STATS_SQL = "WITH " + LATEST_CTE + r"""
SELECT location, count(*) AS n_reviews, avg(length(coalesce(comments, ''))) AS mean_length,
       max(length(coalesce(comments, ''))) AS max_length,
       avg(CASE WHEN comments IS NULL OR regexp_full_match(comments, '\s*') THEN 1.0 ELSE 0.0 END) AS empty_share
FROM latest GROUP BY location
"""

SNAPSHOT_FILES_CTE = r"""
files AS (
  SELECT file_path, left(fname, length(fname) - 15) AS location, month AS snapshot_month,
         lag(file_path) OVER (PARTITION BY left(fname, length(fname) - 15) ORDER BY month, file_path) AS prev_file,
         lag(month) OVER (PARTITION BY left(fname, length(fname) - 15) ORDER BY month, file_path) AS prev_month
  FROM (SELECT DISTINCT file_path, string_split(file_path, '/')[-1] AS fname,
               string_split(file_path, '/')[-2] AS month
        FROM review_lines
        WHERE ends_with(string_split(file_path, '/')[-1], 'reviews.csv.gz')
          AND length(string_split(file_path, '/')[-1]) > 14)
),
file_reviews AS (
  SELECT file_path, review_id, arg_max(comments, line_no) AS comments,
         arg_max(listing_id, line_no) AS listing_id
  FROM quoted_reviews WHERE review_id IS NOT NULL GROUP BY file_path, review_id
)
"""

SNAPSHOT_DELTAS_SQL = "WITH " + SNAPSHOT_FILES_CTE + r""",
cur AS (SELECT f.file_path, c.review_id, c.comments FROM files f JOIN file_reviews c USING (file_path)),
prev AS (SELECT f.file_path, p.review_id, p.comments FROM files f JOIN file_reviews p ON p.file_path = f.prev_file)
SELECT f.file_path, f.location, f.snapshot_month,
       (SELECT count(*) FROM cur WHERE cur.file_path = f.file_path) AS n_reviews,
       (SELECT count(*) FROM cur WHERE cur.file_path = f.file_path AND NOT EXISTS
          (SELECT 1 FROM prev WHERE prev.file_path = f.file_path AND prev.review_id = cur.review_id)) AS n_new,
       (SELECT count(*) FROM prev WHERE prev.file_path = f.file_path AND NOT EXISTS
          (SELECT 1 FROM cur WHERE cur.file_path = f.file_path AND cur.review_id = prev.review_id)) AS n_removed,
       (SELECT count(*) FROM cur JOIN prev USING (file_path, review_id)
          WHERE cur.file_path = f.file_path AND cur.comments IS DISTINCT FROM prev.comments) AS n_edited
FROM files f
"""

REMOVED_REVIEWS_SQL = "WITH " + SNAPSHOT_FILES_CTE + r"""
SELECT f.location, p.review_id, p.listing_id, f.prev_month AS last_seen_month, f.snapshot_month
FROM files f JOIN file_reviews p ON p.file_path = f.prev_file
WHERE NOT EXISTS (SELECT 1 FROM file_reviews c WHERE c.file_path = f.file_path AND c.review_id = p.review_id)
"""

REVIEW_CHANGES_SQL = r"""
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY snapshot_month, landed_at, file_path, line_no) AS k,
         (listing_id, date, reviewer_id, reviewer_name, comments) AS val
  FROM quoted_reviews WHERE review_id IS NOT NULL
),
firsts AS (SELECT review_id, val AS first_val FROM ordered WHERE k = 1)
SELECT o.review_id, count(DISTINCT o.val) AS n_versions,
       arg_min(o.comments, o.k) AS first_comments, arg_max(o.comments, o.k) AS last_comments,
       arg_min(o.snapshot_month, o.k) AS first_month,
       arg_min(o.snapshot_month, o.k) FILTER (WHERE o.val IS DISTINCT FROM f.first_val) AS changed_month
FROM ordered o JOIN firsts f USING (review_id)
GROUP BY o.review_id HAVING count(DISTINCT o.val) > 1
"""

REVIEW_HISTORY_SQL = r"""
WITH snapshots AS (
  SELECT location, month, row_number() OVER (PARTITION BY location ORDER BY month) AS nth,
         lead(month) OVER (PARTITION BY location ORDER BY month) AS next_month
  FROM (SELECT DISTINCT left(string_split(file_path, '/')[-1], -15) AS location, string_split(file_path, '/')[-2] AS month
        FROM review_lines WHERE string_split(file_path, '/')[-1] LIKE '_%reviews.csv.gz')
),
shown AS (
  SELECT q.*, s.nth, s.next_month, row(q.listing_id, q.date, q.reviewer_id, q.reviewer_name, q.comments) AS version
  FROM quoted_reviews q JOIN snapshots s ON s.location = q.location AND s.month = q.snapshot_month
  WHERE q.review_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY q.location, q.review_id, q.snapshot_month ORDER BY q.file_path DESC, q.line_no DESC) = 1
),
marked AS (
  SELECT *, CASE WHEN lag(nth) OVER w = nth - 1 AND lag(version) OVER w IS NOT DISTINCT FROM version THEN 0 ELSE 1 END AS begins
  FROM shown WINDOW w AS (PARTITION BY location, review_id ORDER BY nth)
),
runs AS (SELECT *, sum(begins) OVER (PARTITION BY location, review_id ORDER BY nth) AS run FROM marked)
SELECT location, review_id, min(snapshot_month) AS from_month, arg_max(row(next_month), nth)[1] AS to_month,
       any_value(version)[1] AS listing_id, any_value(version)[2] AS date, any_value(version)[3] AS reviewer_id,
       any_value(version)[4] AS reviewer_name, any_value(version)[5] AS comments
FROM runs GROUP BY location, review_id, run
"""

TOP_WORDS_NORMALISED_SQL = r"""
WITH areas AS (SELECT listing_id, min(location) AS area FROM quoted_reviews
               WHERE listing_id IS NOT NULL GROUP BY listing_id),
tokens AS (SELECT listing_id, unnest(regexp_extract_all(lower(comments), '[\p{L}\p{Nd}]+')) AS word
           FROM quoted_reviews WHERE listing_id IS NOT NULL),
kept AS (SELECT * FROM tokens WHERE length(word) > 1 AND word NOT IN (
  'a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'from', 'had', 'has', 'have', 'i',
  'in', 'is', 'it', 'its', 'of', 'on', 'or', 'our', 'so', 'that', 'the', 'there', 'they', 'this',
  'to', 'us', 'was', 'we', 'were', 'will', 'with', 'would', 'you')),
ranked AS (SELECT listing_id, word, row_number() OVER (PARTITION BY listing_id ORDER BY count(*) DESC, word) AS rn
           FROM kept GROUP BY listing_id, word)
SELECT r.listing_id, a.area, string_agg(r.word, ',' ORDER BY r.rn) AS words
FROM ranked r JOIN areas a USING (listing_id) WHERE r.rn <= 5 GROUP BY r.listing_id, a.area
"""
