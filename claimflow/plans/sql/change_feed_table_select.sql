-- change_feed_table_select: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
SELECT DISTINCT seq, src_table AS topic, op, ACCOUNT_ID
FROM customers_cdc WHERE src_table = 'ORCL.ADMIN1.CUSTOMERS'
