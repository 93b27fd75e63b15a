-- Brazilian-format unit costs as decimals.
SELECT CODPRODUTO, VALORCUSTO,
       CASE WHEN ok THEN TRY_CAST(replace(replace(trim(VALORCUSTO), '.', ''), ',', '.') AS DECIMAL(15,2)) END AS unit_cost,
       coalesce(ok, false) AS valid
FROM (SELECT *, regexp_full_match(trim(VALORCUSTO), '([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]{1,2})?') AS ok
      FROM product_costs) t
