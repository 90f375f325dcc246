"""DuckDB equivalents of the corpus queries that can be expressed in plain SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

DOCUMENT_REPETITION = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words FROM documents
), words AS MATERIALIZED (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT id, place, list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), duplicated AS (
    SELECT id, place, n FROM runs, range(5, 11) AS lengths(n)
    WHERE len(run) >= n QUALIFY count(*) OVER (PARTITION BY id, array_to_string(run[1:n], ' ')) > 1
), covered AS (
    SELECT id, n, count(*) AS n_words, sum(length(word)) AS chars
    FROM (SELECT DISTINCT id, n, unnest(range(place, place + n)) AS place FROM duplicated) JOIN words USING (id, place)
    GROUP BY id, n
), coverage AS (
    SELECT id, max(n_words) FILTER (n = 5) AS repeated, map(list(n), list(chars)) AS chars FROM covered GROUP BY id
), lines AS (
    SELECT id, sum(times - 1) AS repeats, sum((times - 1) * length(line)) / sum(times * length(line)) AS share
    FROM (
        SELECT id, line, count(*) AS times FROM (SELECT id, unnest(string_split(text, chr(10))) AS line FROM texts)
        WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY id, line
    ) GROUP BY id
), measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(repeats, 0)::BIGINT AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        coalesce(share, 0) AS dup_line_share,
        [coalesce(chars[n] / word_chars, 0) FOR n IN range(1, 11)] AS shares
    FROM texts LEFT JOIN coverage USING (id) LEFT JOIN lines USING (id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND dup_line_share <= 0.2 AND shares[5] <= 0.15 AND shares[6] <= 0.14 AND shares[7] <= 0.13
        AND shares[8] <= 0.12 AND shares[9] <= 0.11 AND shares[10] <= 0.10 AS kept,
    dup_line_share, shares[5] AS dup_5gram_share, shares[6] AS dup_6gram_share, shares[7] AS dup_7gram_share,
    shares[8] AS dup_8gram_share, shares[9] AS dup_9gram_share, shares[10] AS dup_10gram_share
FROM measured
"""

ARCHIVED_PAGES = """
WITH hashed AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex, 1 + 10 * (digit // 8), 10))::BIGINT >> (35 - 5 * (digit % 8))) & 31)
        ] FOR digit IN range(32)
    ], '') AS payload_digest,
    if(page_id IS NOT DISTINCT FROM first_page, 'response', 'revisit') AS record_type,
    if(record_type = 'revisit', first_page, NULL) AS refers_to,
    coalesce(nullif(url, ''), 'about:blank') AS url
FROM hashed
"""
