-- The book's names in entry order, numbered over the whole book.
SELECT CAST(row_number() OVER (ORDER BY recipe_seq) AS BIGINT) AS line_no, recipe_seq, name
FROM recipe_book
