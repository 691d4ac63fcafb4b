"""Brute-force DuckDB reference queries for some of the jobs in :mod:`trafficlens.llm.queries`."""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT row_number() OVER () AS doc, doc_id, body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT doc, place,
           list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS phrase
    FROM placed
), repeated AS (
    SELECT doc, place FROM phrases WHERE len(phrase) = 5 QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1
), covered AS (
    SELECT doc, count(DISTINCT place + shift) AS n FROM repeated, range(5) AS shifts(shift) GROUP BY doc
), measured AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(list_distinct(words)) AS n_distinct,
           length(regexp_replace(body, '[^\p{L}\p{M}]', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len([pair FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]]) AS n_stutters
    FROM split LEFT JOIN covered USING (doc)
), judged AS (
    SELECT *, (n_words < 10)::INT + 2 * (5 * n_repeat_words > n_words)::INT
              + 4 * (n_symbols > 3 AND 10 * n_symbols > n_words)::INT + 8 * (5 * n_dup_lines > 2 * n_lines)::INT
              + 16 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT
              + 32 * (word_chars - n_letters > greatest(n_letters, 100))::INT
              + 64 * (5 * n_capitals > 2 * n_letters)::INT
              + 128 * (n_distinct * n_distinct < 2 * n_words)::INT + 256 * (n_words < 50)::INT
              + 512 * (n_words < 5 * n_lines)::INT + 1024 * (10 * n_stutters > 3 * n_words)::INT AS bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, bits % 4 > 0 AS base_failed,
       bits IN (0, 256, 512, 768) AS kept, bits::BIGINT AS failed_rules, 2 AS policy_version
FROM judged"""

NEAREST_VECTORS = """
WITH quantized AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantized AS q JOIN quantized AS c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10"""
