-- One row per kept invoice line with the raw rows merged into it.
SELECT NroVenda, line_no, raw_rows FROM ({{_sales_fact_rows}}) f
