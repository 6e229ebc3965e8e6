"""DuckDB reference query for substring deduplication that materializes every word window."""

WORDS_OUTSIDE_REPEATS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place AS start, string_agg(word, ' ') OVER ahead AS wording FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20),
later AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY wording ORDER BY doc_id, start) > 1),
kept AS (
    SELECT doc_id, list(word ORDER BY place) AS words
    FROM places ANTI JOIN (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM later)
        USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(texts.words) AS n_words, n_words - coalesce(len(kept.words), 0) AS n_removed,
       sha256(coalesce(array_to_string(kept.words, ' '), '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
