"""DuckDB reference SQL for the corpus queries that have exact results, used for validation on small tables."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
    WITH RECURSIVE worded AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS w FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
        FROM worded WHERE len(w) > 0),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b, shared = x.n AND shared = y.n AS equal
        FROM (
            SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS shared
            FROM shingles l JOIN shingles r USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 80 * (x.n + y.n - shared)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n AS n_shingles, component_id,
        coalesce((SELECT min(b) FROM links WHERE a = doc_id AND equal), doc_id) AS same_as
    FROM sizes JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL) USING (doc_id)"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
    WITH texts AS MATERIALIZED (SELECT doc_id, {_WORDS} AS w FROM documents),
    items AS (SELECT item_id, {_WORDS} AS w, least(len(w), 10) AS width FROM benchmark WHERE len(w) > 0),
    windows AS (
        SELECT item_id,
            unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS passage
        FROM items),
    passages AS (
        SELECT doc_id, width, unnest(range(1, len(w) - width + 2)) AS start,
            unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS passage
        FROM texts, (SELECT DISTINCT width FROM items)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
        FROM passages JOIN windows USING (passage))
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(w) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

ARCHIVED_PAGES_SQL = """
    SELECT page_id, strlen(body) AS payload_bytes, sha1(body) AS payload_digest,
        IF(payload_bytes >= 1000 AND page_id < latest, 'revisit', 'response') AS record_type,
        IF(record_type = 'revisit', latest, NULL) AS refers_to,
        replace(replace(coalesce(url, ''), chr(13), '%0D'), chr(10), '%0A') AS url
    FROM (SELECT *, coalesce(html, '') AS body, max(page_id) OVER (PARTITION BY body) AS latest FROM pages)"""


def _assign_centroids_sql(step: int) -> str:
    """Build the CTE that assigns each subvector to its nearest centroid after ``step`` k-means iterations."""
    return f"""
    assigned{step} AS MATERIALIZED (
        SELECT vec_id, label, part, xs, entry,
            list_inner_product(xs, xs) - 2 * list_inner_product(xs, cs) + list_inner_product(cs, cs) AS distance
        FROM parts JOIN books{step} USING (part)
        QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1)"""


def _update_codebooks_sql(step: int) -> str:
    """Build the CTE that recomputes the codebook centroids for the next k-means iteration."""
    return f"""
    books{step + 1} AS MATERIALIZED (
        SELECT part, entry, coalesce(means, cs) AS cs FROM books{step} LEFT JOIN (
            SELECT part, entry, list(mean ORDER BY place) AS means FROM (
                SELECT part, entry, place, floor(sum(x) / count(*)) AS mean
                FROM (SELECT part, entry, unnest(xs) AS x, generate_subscripts(xs, 1) AS place FROM assigned{step})
                GROUP BY ALL)
            GROUP BY ALL) USING (part, entry))"""


EMBEDDING_CODES_SQL = f"""
    WITH parts AS MATERIALIZED (
        SELECT vec_id, label, part, len(embedding) // 4 AS width,
            [floor(1024 * x::DOUBLE) FOR x IN embedding[part * width + 1:(part + 1) * width]] AS xs
        FROM embeddings, range(4) r(part) WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])),
    books0 AS (
        SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, xs AS cs FROM parts
        QUALIFY entry < 256),
    {",".join(f"{_assign_centroids_sql(step)}, {_update_codebooks_sql(step)}" for step in range(4))}, {_assign_centroids_sql(4)}
    SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
        (SELECT sha256(string_agg(array_to_string(cs::BIGINT[], ','), ',' ORDER BY part, entry)) FROM books4)
            AS codebooks_sha256
    FROM (
        SELECT vec_id, label, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
            sum(distance)::BIGINT AS error
        FROM assigned4 GROUP BY ALL)"""
