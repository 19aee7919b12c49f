-- The saved top-three ranking with its total named nb_exemplaires.
SELECT auteur, CAST(SUM(nb_exemplaires) AS BIGINT) AS nb_exemplaires
FROM catalogue GROUP BY auteur
ORDER BY nb_exemplaires DESC NULLS LAST, auteur ASC NULLS FIRST
LIMIT 3
