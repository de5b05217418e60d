-- cast_account_ids: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
SELECT DISTINCT seq, ACCOUNT_ID, CAST(trunc(ACCOUNT_ID) AS INTEGER) AS account_id FROM customers_cdc
