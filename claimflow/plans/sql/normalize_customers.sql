-- normalize_customers: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
SELECT CAST(trunc(ACCOUNT_ID) AS INTEGER) AS account_id,
       FIRST_NAME AS first_name, LAST_NAME AS last_name, DOB AS dob,
       STATE_OF_RESIDENCE AS state_of_residence, EMAIL AS email, DRIVERS_LICENSE_NUM AS drivers_license_num,
       CAST(timezone('UTC', POLICY_EXPIRATION_DATE) AS DATE) AS policy_expiration_date,
       date_trunc('millisecond', timezone('UTC', change_ts)) AS updated_at, seq, op, src_table
FROM customers_cdc
