-- Distinct non-NULL ISBNs and total copies per category (NULL category is a group).
SELECT categorie,
       CAST(COUNT(DISTINCT isbn) AS BIGINT) AS nb_titres_distincts,
       CAST(SUM(nb_exemplaires) AS BIGINT) AS total_exemplaires
FROM catalogue GROUP BY categorie
