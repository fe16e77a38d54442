"""Brute-force DuckDB reference queries that define the expected results of corpus jobs."""

EXACT_NEIGHBORS = """
WITH quantized AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM quantized q JOIN quantized c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""

ARCHIVE_PAGES = """
WITH captures AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i:
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * i + 1, 5))::INTEGER + 1]
       ), '') AS payload_digest,
       if(page_id = latest, 'response', 'revisit') AS record_type,
       nullif(latest, page_id) AS refers_to
FROM captures
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER ahead) AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM words ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
