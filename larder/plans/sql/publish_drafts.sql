-- The cook book with every assembled draft appended after its rows.
WITH stops AS (
    SELECT draft_id, min(name) AS name, min(CASE WHEN line = '' THEN pos END) AS stop_pos
    FROM recipe_drafts GROUP BY draft_id
),
assembled AS (
    SELECT s.draft_id, s.name,
           coalesce(string_agg(d.line, ',' ORDER BY d.pos) FILTER (WHERE s.stop_pos IS NULL OR d.pos < s.stop_pos), '') AS ingredients
    FROM stops s JOIN recipe_drafts d USING (draft_id)
    GROUP BY s.draft_id, s.name
)
SELECT recipe_seq, name, ingredients, 'book' AS source FROM recipe_book
UNION ALL
SELECT (SELECT coalesce(max(recipe_seq), 0) FROM recipe_book) + row_number() OVER (ORDER BY draft_id) AS recipe_seq,
       name, ingredients, 'draft' AS source
FROM assembled
