-- The three authors with the most copies; NULL totals last, ties by author (NULL first).
SELECT auteur, CAST(SUM(nb_exemplaires) AS BIGINT) AS total_exemplaires
FROM catalogue GROUP BY auteur
ORDER BY total_exemplaires DESC NULLS LAST, auteur ASC NULLS FIRST
LIMIT 3
