-- The places where each document names a family of licenses.
WITH families(label, phrase) AS (
    VALUES ('gpl', 'gnu general public license '), ('apache', 'apache license '), ('cc-by', 'cc by '), ('mit', 'mit license ')
), split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), starts AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           unnest([array_to_string(words[i + 1:i + 4], ' ') || ' ' FOR i IN range(len(words))]) AS wording
    FROM split
), mentions AS (
    SELECT doc_id, place, label FROM starts JOIN families ON starts_with(wording, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN mentions USING (doc_id)
GROUP BY doc_id
