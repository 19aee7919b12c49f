-- Opening stock per cleaned ISBN (NULL ISBN is one row): copies summed, current = initial.
SELECT isbn, CAST(SUM(nb_exemplaires) AS BIGINT) AS stock_initial, CAST(SUM(nb_exemplaires) AS BIGINT) AS stock_actuel
FROM catalogue GROUP BY isbn
