"""DuckDB reference queries giving the expected results of the corpus queries expressible in SQL."""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scored AS (
        SELECT query.vec_id AS query_id, other.vec_id,
            list_dot_product(query.vector, other.vector)::BIGINT AS score
        FROM vectors AS query
        JOIN vectors AS other ON query.vec_id <> other.vec_id
        WHERE query.vec_id % 50 = 0
    )
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
        vec_id, score
    FROM scored
    QUALIFY rank <= 5
"""

QUALITY_VERDICTS = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN string_split(body, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), phrases AS (
        SELECT doc_id, place,
            word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
        FROM placed
        WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    ), repeated AS (
        SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n
        FROM repeated, range(3) AS steps(step)
        GROUP BY doc_id
    )
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        NOT base_failed
            AND 2 * length(array_to_string(list_distinct(lines), ''))
                >= length(array_to_string(lines, ''))
            AND n_symbols <= 0.03::DOUBLE * length(body)
            AND len(regexp_extract_all(body, '\p{Lu}')) <= 0.4::DOUBLE * length(body)
            AND len(regexp_extract_all(body, '!')) <= 0.05::DOUBLE * length(body)
            AND len(regexp_extract_all(body, '[0-9]')) <= 0.4::DOUBLE * length(body) AS kept
    FROM texts LEFT JOIN covered USING (doc_id)
"""
