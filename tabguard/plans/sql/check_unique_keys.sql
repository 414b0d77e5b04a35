-- row_id values held by more than one row.
SELECT row_id, count(*) AS n_rows FROM samples GROUP BY row_id HAVING count(*) > 1
