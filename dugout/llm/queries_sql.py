"""DuckDB equivalents of the corpus queries, limited to the columns that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id DESC) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[place + 1 : place + 5])::INT + 1] FOR place IN range(0, 160, 5)
    ], '') AS payload_digest,
    IF(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads"""

QUALITY_MEASUREMENTS = rf"""
WITH parts AS (
    SELECT doc_id, {_WORDS} AS words, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS place,
        unnest([array_to_string(words[place : place + 7], ' ') FOR place IN range(1, len(words) - 6)]) AS passage
    FROM parts),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS words FROM repeated, range(8) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(parts.words) AS n_words, coalesce(length(array_to_string(parts.words, '')), 0) AS word_chars,
    n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered.words, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS}) AS size, sum(len({_WORDS})) OVER (PARTITION BY source)::BIGINT AS source_size
FROM documents"""

_USABLE_EMBEDDINGS = "embeddings WHERE len([entry FOR entry IN embedding IF isfinite(entry)]) = len(embedding)"

EMBEDDING_DEVIATIONS = f"""
WITH vectors AS (SELECT vec_id, [floor(256 * c::DOUBLE)::BIGINT FOR c IN embedding] AS x FROM {_USABLE_EMBEDDINGS}),
fitted AS (SELECT unnest(x) AS entry, unnest(range(len(x))) AS axis FROM (SELECT DISTINCT x FROM vectors)),
sums AS (SELECT axis, count(*) AS n, sum(entry) AS total FROM fitted GROUP BY axis),
entries AS (SELECT vec_id, unnest(x) AS entry, unnest(range(len(x))) AS axis FROM vectors)
SELECT vec_id, unnest([1, 2, 3, 4]) AS component, n, sum((n * entry - total) * (n * entry - total))::BIGINT AS deviation
FROM entries JOIN sums USING (axis) GROUP BY vec_id, n"""

NEAREST_EMBEDDINGS = f"""
WITH vectors AS (SELECT vec_id, [floor(64 * c::DOUBLE) FOR c IN embedding] AS x FROM {_USABLE_EMBEDDINGS}),
scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_inner_product(asked.x, found.x)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id != found.vec_id WHERE asked.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20"""
