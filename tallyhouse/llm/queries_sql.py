"""DuckDB reference SQL for some of the named queries, used to validate their results independently."""

CHAT_DIGESTS = r"""
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS spoken,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS loss,
        sum(length('### ' || role || ': ' || '</turn>' || chr(10))
            + length(replace(replace(replace(text, '\', '\\'), '### ', '#\## '), '</turn>', '<\/turn>'))) AS chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(spoken) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
    chars::BIGINT AS formatted_chars
FROM joined
"""

REPEATED_WINDOW_REMOVAL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT *, if(place + 12 <= n_words, string_agg(word, ' ') OVER ahead, NULL) AS content
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, content IS NOT NULL AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeats FROM windows),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

BOILERPLATE_REMOVAL = r"""
WITH pages AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines, count(*) OVER (PARTITION BY source) AS total
    FROM documents
),
lines AS (SELECT doc_id, source, total, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pages),
trimmed AS (SELECT *, regexp_replace(line, '^[ \t\r\f\v]+|[ \t\r\f\v]+$', '', 'g') AS content FROM lines),
counted AS (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS holders FROM trimmed),
judged AS (
    SELECT doc_id, line, place, content <> '' AND holders >= 3 AND holders / total > 0.01 AS removed FROM counted
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), ''), NULL) AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
