-- Drafts joined with commas in pos order up to their first empty line.
WITH stops AS (
    SELECT draft_id, min(name) AS name, min(CASE WHEN line = '' THEN pos END) AS stop_pos
    FROM recipe_drafts
    GROUP BY draft_id
),
kept AS (
    SELECT d.draft_id, d.pos, d.line
    FROM recipe_drafts d JOIN stops s USING (draft_id)
    WHERE s.stop_pos IS NULL OR d.pos < s.stop_pos
)
SELECT s.draft_id,
       s.name,
       coalesce((SELECT string_agg(k.line, ',' ORDER BY k.pos) FROM kept k WHERE k.draft_id = s.draft_id), '') AS ingredients,
       CAST((SELECT count(*) FROM kept k WHERE k.draft_id = s.draft_id) AS INTEGER) AS n_lines
FROM stops s
