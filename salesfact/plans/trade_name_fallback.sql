-- Trade name unless blank, else registered name.
SELECT CLIENCODIGO,
       CASE WHEN coalesce(rtrim(CLIENFANTASIA, ' '), '') <> '' THEN CLIENFANTASIA ELSE CLIENNOME END AS NomeFantasia
FROM erp_customers
