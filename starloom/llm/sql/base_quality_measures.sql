-- The counts behind the hard limits on a document's length and repetition.
WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [x FOR x IN string_split(whole, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
repeated_windows AS (
    SELECT doc_id, start
    FROM texts, range(1, len(words) - 6) AS starts (start)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[start:start + 7]) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS repeated
    FROM repeated_windows, range(8) AS steps (step)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
