-- Nothing before the first refresh, and the stored history after the refresh runs.
SELECT * FROM ({{sales_history_refresh}}) h
