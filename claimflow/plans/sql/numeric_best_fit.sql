-- numeric_best_fit: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
SELECT load_line, CAST(account_id AS BIGINT) AS acct_p10, CAST(account_id AS DOUBLE) AS acct_p38,
       CAST(load_line AS DOUBLE) AS line_p19, CAST(account_id AS DOUBLE) AS frac
FROM customer_load
