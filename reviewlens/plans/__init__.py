"""End-to-end jobs.

Each public function takes a session and the folder that holds the input tables
(``review_lines``, ``index_pages``, ``landed_files``, ``market_csv_lines``,
``market_json_lines``) and returns its result as a DataFrame. Jobs whose output is a stored
table write it under the session's checkpoint folder and return what they read back.
"""
