-- Each text without the lines that five or more sources carry, by exact counts.
WITH numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), line AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM numbered
), widespread AS (
    SELECT content, true AS removed FROM line WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT [source]) >= 5
), cleaned AS (
    SELECT doc_id, count(removed) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS text
    FROM line LEFT JOIN widespread USING (content)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
