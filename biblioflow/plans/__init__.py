"""Complete jobs over a folder of stored tables.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the tables
(``holdings``, ``lending_events``, ``stock_shards``, ``loan_requests``,
``event_posts``, ``text_lines``, ``branch_events``) as Parquet.  Jobs write their reports
and stored tables under the session's shared folder (see
``biblioflow.config``) and return a DataFrame of their result.
"""
