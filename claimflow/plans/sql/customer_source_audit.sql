-- customer_source_audit: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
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
before AS (
  SELECT f.account_id, CASE WHEN c.op <> 'D' THEN row(c.FIRST_NAME, c.LAST_NAME, c.DOB, c.STATE_OF_RESIDENCE, c.EMAIL, c.DRIVERS_LICENSE_NUM, c.POLICY_EXPIRATION_DATE) END AS state
  FROM found f LEFT JOIN changes c ON c.account_id = f.account_id AND c.seq <= f.low_seq
  QUALIFY row_number() OVER (PARTITION BY f.account_id ORDER BY c.seq DESC NULLS LAST) = 1
),
allowed AS (
  SELECT * FROM before
  UNION ALL
  SELECT f.account_id, CASE WHEN c.op <> 'D' THEN row(c.FIRST_NAME, c.LAST_NAME, c.DOB, c.STATE_OF_RESIDENCE, c.EMAIL, c.DRIVERS_LICENSE_NUM, c.POLICY_EXPIRATION_DATE) END
  FROM found f JOIN changes c ON c.account_id = f.account_id AND c.seq > f.low_seq AND c.seq <= f.high_seq
),
judged AS (
  SELECT f.account_id, f.snapshot_row IS NULL AS nothing,
         bool_or(CASE WHEN f.snapshot_row IS NULL OR a.state IS NULL THEN f.snapshot_row IS NULL AND a.state IS NULL
                      ELSE a.state IS NOT DISTINCT FROM row(f.FIRST_NAME, f.LAST_NAME, f.DOB, f.STATE_OF_RESIDENCE, f.EMAIL, f.DRIVERS_LICENSE_NUM, f.POLICY_EXPIRATION_DATE) END) AS met,
         bool_or(a.state IS NOT NULL) AS present
  FROM found f JOIN allowed a USING (account_id)
  GROUP BY ALL
)
SELECT account_id, CASE WHEN nothing THEN 'missing_in_source' WHEN NOT present THEN 'missing_in_feed' ELSE 'differs' END AS fault
FROM judged WHERE NOT met
