"""DuckDB reference SQL that defines the expected results of the feed queries in tests."""

_WORDS = """
words AS (
    SELECT drop_no, sent_at, received_at,
           unnest(CASE WHEN line_text <> '' AND rtrim(line_text, ' ') = '' THEN []
                       ELSE string_split(rtrim(line_text, ' '), ' ') END) AS word
    FROM feed_lines WHERE feed = 'words'
)"""

WORD_COUNTS = (
    f"WITH {_WORDS} SELECT word, count(*) AS word_count FROM words GROUP BY word"
)

TOP_WORDS = f"""
SELECT (row_number() OVER (ORDER BY word_count DESC, word))::INT AS place, word, word_count
FROM ({WORD_COUNTS}) WHERE word <> '' QUALIFY place <= 100
"""

WORD_COUNTS_AROUND_STOP = f"""
WITH {_WORDS}
SELECT word, count(*) FILTER (drop_no <= 2) AS count_at_stop, count(*) AS word_count FROM words GROUP BY word
"""


def _build_window_counts_sql(time_col: str) -> str:
    return f"""
    WITH {_WORDS}, placed AS (
        SELECT word, time_bucket(INTERVAL 5 SECOND, {time_col}) - unnest([0, 5]) * INTERVAL 1 SECOND AS window_start
        FROM words WHERE {time_col} IS NOT NULL
    )
    SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, word, count(*) AS word_count
    FROM placed GROUP BY ALL
    """


ARRIVAL_WINDOW_COUNTS = _build_window_counts_sql("received_at")
EVENT_WINDOW_COUNTS = _build_window_counts_sql("sent_at")

_WATERMARKED = f"""
{_WORDS},
drops AS (SELECT DISTINCT drop_no FROM feed_lines WHERE feed = 'words'),
marks AS (
    SELECT drop_no, (SELECT date_trunc('millisecond', max(sent_at)) - INTERVAL 10 MINUTE
                     FROM words WHERE words.drop_no < drops.drop_no) AS watermark
    FROM drops
),
placed AS (
    SELECT drop_no, word, watermark,
           time_bucket(INTERVAL 5 MINUTE, sent_at) - unnest([0, 5]) * INTERVAL 1 MINUTE AS window_start
    FROM words JOIN marks USING (drop_no) WHERE sent_at IS NOT NULL
),
judged AS (
    SELECT *, window_start + INTERVAL 10 MINUTE AS window_end, coalesce(window_end <= watermark, false) AS ignored
    FROM placed
)"""

FINALIZED_WINDOW_COUNTS = f"""
WITH {_WATERMARKED}
SELECT window_start, window_end, word, count(*) AS word_count FROM judged
WHERE NOT ignored
  AND window_end <= (SELECT date_trunc('millisecond', max(sent_at)) - INTERVAL 10 MINUTE FROM words)
GROUP BY ALL
"""

WINDOW_COUNT_UPDATES = f"""
WITH {_WATERMARKED}
SELECT drop_no, window_start, word,
       (sum(count(*)) OVER (PARTITION BY window_start, word ORDER BY drop_no))::BIGINT AS word_count
FROM judged WHERE NOT ignored GROUP BY drop_no, window_start, word
"""

WATERMARK_LOSSES = f"""
WITH {_WATERMARKED}
SELECT drop_no, watermark,
       (SELECT count(sent_at) FROM words w WHERE w.drop_no = m.drop_no) AS words,
       (SELECT count(*) FROM words w WHERE w.drop_no = m.drop_no AND sent_at < m.watermark) AS late_words,
       (SELECT count(*) FROM judged j WHERE j.drop_no = m.drop_no AND ignored) AS ignored_pairs
FROM marks m
"""

TYPED_PEOPLE = """
WITH fields AS (
    SELECT regexp_extract(line_text, '^("[^"]*"|[^,]*)(?:,("[^"]*"|[^,]*))?', ['name', 'age']) AS field
    FROM feed_lines WHERE feed = 'people_csv' AND trim(line_text, ' ') <> ''
)
SELECT nullif(trim(field.name, '"'), '') AS name,
       CASE WHEN regexp_full_match(trim(field.age, '"'), '[+-]?[0-9]+')
            THEN try_cast(trim(field.age, '"') AS INT) END AS age
FROM fields
"""

LINES_PER_BATCH = """
SELECT feed AS query_name, drop_no, count(*) AS input_rows,
       (sum(count(*)) OVER (PARTITION BY feed ORDER BY drop_no))::BIGINT AS total_rows
FROM feed_lines WHERE feed IN ('words', 'device_socket') GROUP BY feed, drop_no
"""
