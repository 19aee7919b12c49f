-- Distinct non-NULL ISBNs per publication year, NULL year included.
SELECT CAST(year(date_publication) AS INTEGER) AS annee, CAST(COUNT(DISTINCT isbn) AS BIGINT) AS nb_livres_distincts
FROM catalogue GROUP BY annee
