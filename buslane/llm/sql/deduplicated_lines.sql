WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM split
), ordered AS (
    SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_content,
        row_number() OVER (ORDER BY doc_id, line_no) AS place,
        row_number() OVER (PARTITION BY line ORDER BY doc_id, line_no) > 1 AS is_repeat
    FROM lines
), ends AS (
    -- One edit cannot touch both the first and the last nine characters of twenty.
    SELECT place, line, unnest(['<' || left(line, 9), '>' || right(line, 9)]) AS one_end
    FROM ordered WHERE has_content AND NOT is_repeat AND length(line) >= 20
), near AS (
    SELECT a.place FROM ends a JOIN ends b ON a.one_end = b.one_end AND b.place < a.place
    WHERE CASE WHEN abs(length(a.line) - length(b.line)) <= 1 THEN
        len(list_filter(range(1, length(a.line) + 1), lambda n: left(a.line, n) = left(b.line, n)))
        + len(list_filter(range(1, length(a.line) + 1), lambda n: right(a.line, n) = right(b.line, n)))
        >= greatest(length(a.line), length(b.line)) - 1 END
), judged AS (
    SELECT *, has_content AND is_repeat AS is_exact, place IN (SELECT place FROM near) AS is_near
    FROM ordered
)
SELECT doc_id,
    CASE WHEN count(line) > 0 THEN coalesce(
        string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_exact AND NOT is_near), '')
    END AS text,
    count(*) FILTER (has_content) AS n_lines,
    count(*) FILTER (is_exact) AS n_exact_removed,
    count(*) FILTER (is_near) AS n_near_removed
FROM split LEFT JOIN judged USING (doc_id) GROUP BY doc_id
