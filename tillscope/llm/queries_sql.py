"""DuckDB equivalents of the text queries that can be expressed in SQL."""

RULE_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest([array_to_string(words[n:n + 2], ' ') FOR n IN range(1, len(words) - 1)]) AS phrase
    FROM split),
repeated AS (
    SELECT doc_id, unnest(range(place, place + 3)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)),
covered AS (SELECT doc_id, count(DISTINCT place) AS places FROM repeated GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND 10 * n_symbols <= n_words AND 2 * n_dup_lines <= len(lines)
        AND 2 * len([w FOR w IN words IF w = upper(w) AND w <> lower(w)]) <= n_words
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM split LEFT JOIN covered USING (doc_id)"""
