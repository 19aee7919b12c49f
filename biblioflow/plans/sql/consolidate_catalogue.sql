-- One entry per cleaned ISBN: attributes of its first row (NULLs included), copies summed.
SELECT isbn,
       first.titre AS titre,
       first.auteur AS auteur,
       first.categorie AS categorie,
       first.date_publication AS date_publication,
       stock_initial,
       first_row_order
FROM (
    SELECT isbn,
           arg_min({'titre': titre, 'auteur': auteur, 'categorie': categorie, 'date_publication': date_publication}, row_order) AS first,
           CAST(SUM(nb_exemplaires) AS BIGINT) AS stock_initial,
           CAST(MIN(row_order) AS BIGINT) AS first_row_order
    FROM catalogue GROUP BY isbn
)
