"""DuckDB reference queries that the tests use to validate the jobs with fully exact results."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

SPELLING_VARIANTS = r"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents)
    GROUP BY word
    HAVING length(word) >= 6 AND n >= 5
), shortened AS MATERIALIZED (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), near AS (
    SELECT x.word, y.word AS other FROM shortened x JOIN shortened y USING (place, rest) WHERE x.word != y.word
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened
), forms AS MATERIALIZED (
    SELECT w.word, w.n, count(o.word) AS n_near,
           if(max(o.n) >= 5 * w.n, first(o.word ORDER BY o.n DESC NULLS LAST, o.word), NULL) AS form,
           if(max(o.n) >= 5 * w.n, max(o.n), NULL) AS form_n
    FROM words w LEFT JOIN near ON near.word = w.word LEFT JOIN words o ON o.word = near.other
    GROUP BY w.word, w.n
), chains AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL
    SELECT forms.word, root FROM forms JOIN chains ON chains.word = forms.form
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word)
"""
