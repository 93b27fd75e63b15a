-- The two line taxes per kept invoice line, missing as zero.
SELECT NroVenda, line_no, ValorICMSST, ValorIPI FROM ({{_sales_fact_rows}}) f
