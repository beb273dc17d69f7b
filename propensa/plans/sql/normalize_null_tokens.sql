-- Text columns of the customer table with '', 'null' and 'None' as nulls.
SELECT p_codmes, key_value, fec_carga,
       CASE WHEN grp_campecs06m IN ('', 'null', 'None') THEN NULL ELSE grp_campecs06m END AS grp_campecs06m,
       CASE WHEN segmento IN ('', 'null', 'None') THEN NULL ELSE segmento END AS segmento,
       CASE WHEN canal_pref IN ('', 'null', 'None') THEN NULL ELSE canal_pref END AS canal_pref,
       CASE WHEN ubigeo IN ('', 'null', 'None') THEN NULL ELSE ubigeo END AS ubigeo,
       CASE WHEN comentario IN ('', 'null', 'None') THEN NULL ELSE comentario END AS comentario
FROM customer_months
