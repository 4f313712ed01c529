WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D]+', '', 'g'), '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT doc_id, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line FROM split)
), shared_lines AS (
    SELECT doc_id, source, content, normalised, line_words
    FROM lines
    WHERE line_words > 0
    QUALIFY count(DISTINCT content) OVER (PARTITION BY source, normalised) > 4
), holders AS (
    SELECT doc_id, len(words) AS n_words, n_words - 2 * shared_words AS own_excess,
           list_distinct([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS windows
    FROM split JOIN (SELECT doc_id, sum(line_words) AS shared_words FROM shared_lines GROUP BY doc_id) USING (doc_id)
), traced_lines AS (
    SELECT doc_id, source, content, normalised,
           first(doc_id) OVER central AS original_id, first(content) OVER central AS original_content
    FROM shared_lines JOIN holders USING (doc_id)
    WINDOW central AS (PARTITION BY source, normalised ORDER BY own_excess, doc_id)
), near_copies AS (
    SELECT pairs.*
    FROM (SELECT DISTINCT doc_id, original_id FROM traced_lines) pairs
    JOIN holders a ON a.doc_id = pairs.doc_id
    JOIN holders b ON b.doc_id = pairs.original_id
    WHERE least(a.n_words, b.n_words) >= greatest(5, 0.75 * greatest(a.n_words, b.n_words))
      AND len(a.windows) + len(b.windows) >= 1.75 * len(list_distinct(a.windows || b.windows))
), boilerplate AS (
    SELECT source AS host, normalised AS frequent_line
    FROM traced_lines ANTI JOIN near_copies USING (doc_id, original_id)
    WHERE content != original_content
    GROUP BY ALL
    HAVING count(DISTINCT content) + 1 > 4
), judged_lines AS (
    SELECT lines.*, frequent_line IS NOT NULL AS is_boilerplate
    FROM lines LEFT JOIN boilerplate ON source IS NOT DISTINCT FROM host AND normalised = frequent_line
    WHERE line_words > 0
), line_totals AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS dup_lines, sum(line_words) FILTER (is_boilerplate) AS removed
    FROM judged_lines
    GROUP BY doc_id
), repeated_windows AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
               unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS five_words
        FROM split
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, five_words) > 1
), repeat_totals AS (
    SELECT doc_id, count(DISTINCT word_no) AS repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word_no FROM repeated_windows)
    GROUP BY doc_id
), signals AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(dup_lines, 0) AS n_dup_lines,
           coalesce(repeat_words, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           coalesce(removed, 0)::BIGINT AS n_removed_words
    FROM split LEFT JOIN line_totals USING (doc_id) LEFT JOIN repeat_totals USING (doc_id)
)
SELECT * EXCLUDE (n_removed_words),
       NOT base_failed AND n_words - n_removed_words >= greatest(10, 0.25 * n_words) AS kept,
       n_removed_words
FROM signals
