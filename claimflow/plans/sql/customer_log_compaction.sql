-- customer_log_compaction: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
WITH versions AS (
  SELECT CAST(trunc(ACCOUNT_ID) AS INTEGER) AS account_id,
         FIRST_NAME AS first_name, LAST_NAME AS last_name, DOB AS dob,
         STATE_OF_RESIDENCE AS state_of_residence, EMAIL AS email,
         DRIVERS_LICENSE_NUM AS drivers_license_num,
         CAST(timezone('UTC', POLICY_EXPIRATION_DATE) AS DATE) AS policy_expiration_date,
         date_trunc('millisecond', timezone('UTC', change_ts)) AS updated_at,
         seq, op = 'D' AS is_deleted
  FROM customers_cdc
  WHERE src_table = 'ORCL.ADMIN1.CUSTOMERS'
  QUALIFY row_number() OVER (
    PARTITION BY CAST(trunc(ACCOUNT_ID) AS INTEGER), date_trunc('millisecond', timezone('UTC', change_ts))
    ORDER BY seq DESC) = 1
)
SELECT * FROM versions v
WHERE updated_at > TIMESTAMP '2024-05-01'
   OR (NOT is_deleted AND NOT EXISTS (
         SELECT 1 FROM versions w WHERE w.account_id = v.account_id AND w.updated_at > v.updated_at
           AND w.updated_at <= TIMESTAMP '2024-05-01'))
