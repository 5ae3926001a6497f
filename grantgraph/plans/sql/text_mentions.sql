-- uses: lexicon_candidates
-- The mentions of every distinct text, found by the text's md5 digest.
WITH RECURSIVE texts AS (
    SELECT md5(text) AS digest, regexp_extract_all(text, '[^\pL\pN]*[\pL\pN]+') AS pieces
    FROM (SELECT project_title AS text FROM projects
          UNION SELECT abstract_text FROM abstracts
          UNION SELECT 'Velmorocyte and TRV-6')
), words AS (
    SELECT digest, place, piece, regexp_extract(piece, '[\pL\pN]+') AS word,
           sum(length(piece)) OVER (PARTITION BY digest ORDER BY place) AS end_pos
    FROM (SELECT digest, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM texts)
), beginnings AS (
    SELECT DISTINCT unnest([array_to_string(parts[:n], ' ') FOR n IN generate_series(1, len(parts))]) AS beginning
    FROM (SELECT string_split(surface_key, ' ') AS parts FROM lexicon_candidates)
), phrases AS (
    SELECT digest, place, end_pos - length(word) AS start_pos, end_pos, word AS mention_text, lower(word) AS surface_key
    FROM words
    UNION ALL
    SELECT p.digest, w.place, p.start_pos, w.end_pos, p.mention_text || w.piece, p.surface_key || ' ' || lower(w.word)
    FROM phrases p
    JOIN beginnings ON beginning = p.surface_key
    JOIN words w ON w.digest = p.digest AND w.place = p.place + 1
), longest AS (
    SELECT * FROM phrases SEMI JOIN lexicon_candidates USING (surface_key)
    QUALIFY row_number() OVER (PARTITION BY digest, start_pos ORDER BY end_pos DESC) = 1
), linked AS (
    SELECT a.*, b.start_pos AS next_start
    FROM longest a
    ASOF LEFT JOIN longest b ON a.digest = b.digest AND a.end_pos <= b.start_pos
), taken AS (
    SELECT * FROM linked QUALIFY row_number() OVER (PARTITION BY digest ORDER BY start_pos) = 1
    UNION ALL
    SELECT l.* FROM taken t JOIN linked l ON l.digest = t.digest AND l.start_pos = t.next_start
)
SELECT digest, start_pos::INT AS start_pos, end_pos::INT AS end_pos, mention_text, surface_key FROM taken
