-- customer_change_feed: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
SELECT seq, src_table, op, timezone('UTC', change_ts) AS change_ts, ACCOUNT_ID, FIRST_NAME, LAST_NAME, DOB,
       STATE_OF_RESIDENCE, EMAIL, DRIVERS_LICENSE_NUM, timezone('UTC', POLICY_EXPIRATION_DATE) AS POLICY_EXPIRATION_DATE,
       row_number() OVER (ORDER BY seq) AS rank
FROM (SELECT DISTINCT * FROM customers_cdc)
