WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           dense_rank() OVER (ORDER BY source) AS host,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT row_no, host, md5(text) AS version, line,
           regexp_replace(trim(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), ' '),
                          '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT row_no, host, text, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), holders AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT host, version, normalised FROM lines)
    QUALIFY count(*) OVER (PARTITION BY host, normalised) > 10
), texts AS (
    SELECT host, version, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT DISTINCT host, md5(text) AS version, text FROM docs)
    SEMI JOIN holders USING (host, version)
), ngrams AS MATERIALIZED (
    SELECT host, version, len(own) AS size, unnest(own) AS ngram
    FROM (SELECT host, version,
                 list_distinct([array_to_string(words[place:place + 4], ' ')
                                FOR place IN generate_series(1, greatest(len(words) - 4, 1))]) AS own
          FROM texts)
), links AS MATERIALIZED (
    SELECT host, a.version, b.version AS other
    FROM ngrams a JOIN ngrams b USING (host, ngram)
    GROUP BY host, a.version, b.version, a.size, b.size
    HAVING 9 * count(*) >= 4 * (a.size + b.size)
), reached AS (
    SELECT host, version, version AS root FROM texts
    UNION
    SELECT host, other, root FROM reached JOIN links USING (host, version)
), families AS (
    SELECT host, version, min(root) AS root FROM reached GROUP BY host, version
), line_counts AS (
    SELECT host, normalised, count(DISTINCT root) AS n_families
    FROM holders JOIN families USING (host, version)
    GROUP BY host, normalised
), judged_lines AS (
    SELECT row_no, line, coalesce(n_families, 0) > 10 AS frequent
    FROM lines LEFT JOIN line_counts USING (host, normalised)
), line_totals AS (
    SELECT row_no, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (frequent) AS n_removed_lines,
           sum(length(line) + 1) FILTER (frequent) AS removed_size
    FROM judged_lines
    GROUP BY row_no
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW w AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(three) OVER (PARTITION BY row_no, three) > 1),
         range(3) AS steps(step)
    GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(words) < 50 OR 2 * coalesce(repeats.n_repeat_words, 0) > len(words) AS base_failed,
           coalesce(n_removed_lines, 0) AS n_removed_lines,
           2 * coalesce(removed_size, 0) > length(text) + 1 AS depleted
    FROM docs LEFT JOIN line_totals USING (row_no) LEFT JOIN repeats USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT (base_failed OR depleted) AS kept, n_removed_lines, depleted
FROM measured
