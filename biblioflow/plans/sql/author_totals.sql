-- Total copies per author.
SELECT auteur, CAST(SUM(nb_exemplaires) AS BIGINT) AS total_exemplaires FROM catalogue GROUP BY auteur
