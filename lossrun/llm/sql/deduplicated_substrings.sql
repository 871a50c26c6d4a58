-- What remains of each document without the 50-word windows that an earlier document has too.
WITH tokens AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos
    FROM {{document_words}}
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS pos,
           unnest([md5(array_to_string(words[i:i + 49], ' '))
                   FOR i IN range(1, len(words) - 48)]) AS content
    FROM {{document_words}}
), copies AS (
    SELECT doc_id, pos, true AS is_copy
    FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), judged AS (
    SELECT doc_id, pos, word,
           count(is_copy) OVER (PARTITION BY doc_id ORDER BY pos ROWS 49 PRECEDING) > 0 AS removed
    FROM tokens LEFT JOIN copies USING (doc_id, pos)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY pos) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
