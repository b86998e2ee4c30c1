WITH texts AS (
    SELECT 'document' AS kind, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', row_number() OVER (), item_id, text
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), uses AS MATERIALIZED (
    SELECT kind, row_no, id, term, count(*) AS uses
    FROM (SELECT kind, row_no, id, unnest(regexp_extract_all(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM texts)
    GROUP BY ALL
), postings AS MATERIALIZED (
    SELECT row_no, id AS doc_id, term, uses AS frequency,
           CAST(sum(uses) OVER (PARTITION BY row_no) AS BIGINT) AS length,
           count(*) OVER (PARTITION BY term) AS holders,
           count(DISTINCT row_no) OVER () AS documents,
           CAST(sum(uses) OVER () AS BIGINT) AS all_terms
    FROM uses
    WHERE kind = 'document'
), scores AS (
    SELECT i.id AS item_id, i.row_no AS query_no, p.doc_id,
           CAST(sum(i.uses
               * CAST(floor(1000 * ln((2 * documents + 2) / (2 * holders + 1))) AS BIGINT)
               * (1000000000 * frequency
                  // (1000 * frequency + 12 * (75 + 25 * length * documents // all_terms)))
           ) AS BIGINT) AS score
    FROM uses i JOIN postings p USING (term)
    WHERE i.kind = 'item'
    GROUP BY i.id, i.row_no, p.row_no, p.doc_id
)
SELECT item_id,
       CAST(row_number() OVER (PARTITION BY query_no ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
