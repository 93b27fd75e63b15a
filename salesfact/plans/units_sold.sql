-- Units per kept invoice line, missing quantity as zero.
SELECT NroVenda, line_no, UNI FROM ({{_sales_fact_rows}}) f
