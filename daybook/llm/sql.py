"""Brute-force reference implementations of selected queries in DuckDB SQL."""

EMBEDDING_NEAR_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.93
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached r GROUP BY vec_id
"""

SHINGLE_NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
        lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM numbered WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(1, n_words - 4)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT s.doc_id, other
    FROM shared s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

TOP_INNER_PRODUCTS = """
WITH usable AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM usable q JOIN usable c ON c.vec_id <> q.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""

EXACT_DUPLICATE_GROUPS = """
WITH normalised AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY text)
"""

STRONGEST_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words FROM documents
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f FROM (
        SELECT lang,
            unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
        FROM pieces, range(1, 4) sizes(size)
    ) GROUP BY ALL
), candidates AS (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10
), cuts AS (
    SELECT c.lang, c.words, a, head.f AS l, rest.f AS r,
        (1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:cut]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
), inside AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS words, a FROM candidates WHERE len(words) = 3
), found AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, a, l, r,
        (SELECT sum(f) FROM counts WHERE lang = cuts.lang AND len(words) = 1)::BIGINT AS n, score
    FROM cuts WHERE NOT EXISTS (
        FROM inside WHERE lang = cuts.lang AND words = cuts.words AND 100 * a >= 50 * cuts.a
    )
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM found QUALIFY rank <= 2000
"""
