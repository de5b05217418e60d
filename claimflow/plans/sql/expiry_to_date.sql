-- expiry_to_date: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
SELECT DISTINCT seq, CAST(timezone('UTC', POLICY_EXPIRATION_DATE) AS DATE) AS policy_expiration_date FROM customers_cdc
