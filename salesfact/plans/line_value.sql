-- Price times quantity per kept invoice line.
SELECT NroVenda, line_no, VALOR FROM ({{_sales_fact_rows}}) f
