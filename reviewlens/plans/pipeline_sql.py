"""Reference SQL (DuckDB dialect) for the scheduled pipeline jobs."""

from reviewlens.plans.reviews_sql import CLEAN_REVIEWS_CTE

_QUARTERS_CTE = CLEAN_REVIEWS_CTE + r""",
newest AS (SELECT date_trunc('quarter', strptime(max(month) || '-01', '%Y-%m-%d')) AS q
           FROM review_file_lines WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])'))
"""

# Newest quarter, the quarter before it, and the newest again: each quarter's rows once.
INGEST_TWO_LATEST_QUARTERS_SQL = "WITH " + _QUARTERS_CTE + r""",
months AS (SELECT strftime(q + to_months(i), '%Y-%m') AS month FROM newest, range(-3, 3) t(i))
SELECT location, listing_id, date, reviewer_name, comments FROM parsed_lines
WHERE month IN (SELECT month FROM months)
"""

# The default word summary over the newest quarter's clean rows only.
SUMMARISE_LATEST_QUARTER_SQL = "WITH " + _QUARTERS_CTE + r""",
months AS (SELECT strftime(q + to_months(i), '%Y-%m') AS month FROM newest, range(0, 3) t(i)),
quarter_rows AS (SELECT * FROM parsed_lines WHERE month IN (SELECT month FROM months)),
docs AS (SELECT listing_id, min(location) AS area, string_agg(comments, ' ') AS body
         FROM quarter_rows WHERE listing_id IS NOT NULL GROUP BY listing_id),
tokens AS (SELECT listing_id, area,
                  unnest(string_split(regexp_replace(coalesce(body, ''), '[^a-zA-Z0-9 -]', '', 'g'), ' ')) AS word
           FROM docs),
ranked AS (SELECT listing_id, area, word,
                  row_number() OVER (PARTITION BY listing_id ORDER BY count(*) DESC, word) AS rn
           FROM tokens WHERE word <> '' GROUP BY listing_id, area, word)
SELECT listing_id, area, string_agg(word, ',' ORDER BY rn) AS most_frequent_used_words
FROM ranked WHERE rn <= 5 GROUP BY listing_id, area
"""
