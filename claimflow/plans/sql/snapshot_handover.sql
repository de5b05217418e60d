-- snapshot_handover: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
WITH changes AS (
  SELECT DISTINCT CAST(ACCOUNT_ID AS BIGINT) AS account_id, seq, op, FIRST_NAME, LAST_NAME, DOB, STATE_OF_RESIDENCE, EMAIL, DRIVERS_LICENSE_NUM, POLICY_EXPIRATION_DATE
  FROM customers_cdc WHERE src_table = 'ORCL.ADMIN1.CUSTOMERS'
),
accounts AS (
  SELECT account_id FROM changes UNION SELECT ACCOUNT_ID FROM customer_snapshot
),
reads AS (
  SELECT a.account_id, r.first_id, r.last_id, r.low_seq, r.high_seq
  FROM accounts a JOIN (SELECT DISTINCT first_id, last_id, low_seq, high_seq FROM customer_snapshot) r
    ON a.account_id BETWEEN r.first_id AND r.last_id
  QUALIFY row_number() OVER (PARTITION BY a.account_id ORDER BY r.low_seq DESC, r.high_seq DESC) = 1
),
found AS (
  SELECT r.account_id, r.low_seq, r.high_seq, s.snapshot_row, s.FIRST_NAME, s.LAST_NAME, s.DOB, s.STATE_OF_RESIDENCE, s.EMAIL, s.DRIVERS_LICENSE_NUM, s.POLICY_EXPIRATION_DATE
  FROM reads r LEFT JOIN customer_snapshot s
    ON s.ACCOUNT_ID = r.account_id AND s.low_seq = r.low_seq AND s.high_seq = r.high_seq
  QUALIFY row_number() OVER (PARTITION BY r.account_id ORDER BY s.snapshot_row DESC NULLS LAST) = 1
),
later AS (
  SELECT c.* FROM changes c LEFT JOIN found f USING (account_id)
  WHERE f.low_seq IS NULL OR c.seq > f.low_seq
  QUALIFY row_number() OVER (PARTITION BY c.account_id ORDER BY c.seq DESC) = 1
),
records AS (
  SELECT account_id, FIRST_NAME, LAST_NAME, DOB, STATE_OF_RESIDENCE, EMAIL, DRIVERS_LICENSE_NUM, POLICY_EXPIRATION_DATE, false AS from_snapshot, seq FROM later WHERE op <> 'D'
  UNION ALL
  SELECT account_id, FIRST_NAME, LAST_NAME, DOB, STATE_OF_RESIDENCE, EMAIL, DRIVERS_LICENSE_NUM, POLICY_EXPIRATION_DATE, true, NULL FROM found
  WHERE snapshot_row IS NOT NULL AND account_id NOT IN (SELECT account_id FROM later)
)
SELECT account_id, FIRST_NAME AS first_name, LAST_NAME AS last_name, DOB AS dob, STATE_OF_RESIDENCE AS state_of_residence, EMAIL AS email, DRIVERS_LICENSE_NUM AS drivers_license_num,
       CAST(timezone('UTC', POLICY_EXPIRATION_DATE) AS DATE) AS policy_expiration_date, from_snapshot, seq
FROM records
