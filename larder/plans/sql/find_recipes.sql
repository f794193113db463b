-- First stored recipe per exact name, with the number of rows of that name.
SELECT name,
       min(recipe_seq) AS recipe_seq,
       arg_min(ingredients, recipe_seq) AS ingredients,
       CAST(count(*) AS BIGINT) AS copies
FROM recipe_book
GROUP BY name
