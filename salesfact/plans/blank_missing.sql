-- Products as display text, missing cells empty.
SELECT coalesce(CAST(PACODIGO AS VARCHAR), '') AS PACODIGO, coalesce(PADESCRICAO, '') AS PADESCRICAO,
       coalesce(CAST(PAPESO_VOLUME AS VARCHAR), '') AS PAPESO_VOLUME,
       coalesce(CAST(PAQTDE_VOLUMES AS VARCHAR), '') AS PAQTDE_VOLUMES
FROM finished_products
