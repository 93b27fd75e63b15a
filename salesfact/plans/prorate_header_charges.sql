-- Header expenses and freight spread over kept lines by line value.
SELECT NroVenda, line_no, ValorDespesas, ValorFrete FROM ({{_sales_fact_rows}}) f
