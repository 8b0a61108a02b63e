"""DuckDB reference queries for corpus jobs expressible in SQL. They are brute force and intended for small tables."""

EMBEDDING_NEAR_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END
), reach(id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT id, other FROM reach JOIN links ON reached = one
)
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links, min(reached) AS component_id,
    id = min(reached) AS kept
FROM reach GROUP BY id
"""

TEXT_NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)), lambda n: array_to_string(words[n:n + 4], ' ')
    )) AS shingle FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

REPEATED_PASSAGES_SQL = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents
), places AS (
    SELECT doc_id, n, data[n:n] AS byte, data[n:n + 49] AS passage
    FROM (SELECT doc_id, data, unnest(generate_series(1, octet_length(data))) AS n FROM texts)
), repeats AS (
    SELECT *, octet_length(passage) = 50 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat FROM places
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY n ROWS 49 PRECEDING) AS removed FROM repeats
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY n) AS opens FROM covered
)
SELECT doc_id, count(n) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY n) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""

QUALITY_VERDICTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
        regexp_replace(lower(trim(source)), '(?s)^[a-z][a-z0-9+.-]*://([^/?#]*@)?(\[.*?\]|[^/?#:]*).*', '\2') AS site
    FROM documents
), windows AS (
    SELECT doc_id, unnest(starts) AS start,
        unnest(list_transform(starts, lambda n: array_to_string(words[n:n + 7], ' '))) AS phrase
    FROM (SELECT doc_id, words, generate_series(1, len(words) - 7) AS starts FROM split)
), repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(8) AS steps(step) GROUP BY doc_id
), checked AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR 100 * n_dup_lines > 30 * len(lines) AS rule_failed,
        nullif(regexp_replace(site, '^www\.|\.$', '', 'g'), '') AS host
    FROM split LEFT JOIN repeated USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS size, avg(rule_failed::INT) AS rate FROM checked WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT avg(rate) AS mean, (var_samp(rate) / (mean * (1 - mean)) - avg(1 / size)) / (1 - avg(1 / size)) AS spread,
        IF(isfinite(spread) AND spread > 0, least(greatest(1 / spread - 1, 2), 1000), 1000) AS strength
    FROM hosts
), verdicts AS (
    SELECT host, (rate * size + mean * strength) / (size + strength) AS host_rate,
        CASE WHEN host_rate > 0.6 THEN 'blocked' WHEN host_rate > 0.3 THEN 'suspect' ELSE 'trusted' END AS host_verdict
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    CASE host_verdict WHEN 'blocked' THEN false WHEN 'suspect' THEN NOT rule_failed ELSE NOT base_failed END AS kept,
    rule_failed, host, host_rate, host_verdict
FROM checked LEFT JOIN verdicts USING (host)
"""
