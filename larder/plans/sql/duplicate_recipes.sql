-- Groups of exact resubmissions (same name and ingredients text).
SELECT name,
       min(recipe_seq) AS first_seq,
       CAST(count(*) AS BIGINT) AS copies,
       list_sort(list(recipe_seq)) AS seqs
FROM recipe_book
GROUP BY name, ingredients
HAVING count(*) >= 2
