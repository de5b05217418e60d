-- claim_outcomes_batch: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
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
),
claims AS (
  SELECT claim_id, account_id, loss_type,
         CASE WHEN regexp_full_match(date_of_loss, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date_of_loss, '%Y-%m-%d') AS DATE) END AS date_of_loss,
         make_timestamp(CAST(floor(submitted_at) AS BIGINT) * 1000000) AS submitted_at,
         state_of_loss, amount_of_loss, police_report_uploaded, pictures_needed, pictures_uploaded,
         timezone('UTC', record_ts) AS record_ts
  FROM auto_fnol
),
looked AS (
  SELECT c.*, v.account_id AS v_account, v.first_name, v.last_name, v.dob, v.state_of_residence, v.email,
         v.drivers_license_num, v.policy_expiration_date, v.seq AS v_seq, v.is_deleted,
         v.updated_at AS v_updated_at
  FROM claims c ASOF LEFT JOIN versions v
    ON c.account_id = v.account_id AND c.submitted_at >= v.updated_at
),
outcomes AS (
  SELECT claim_id, account_id, submitted_at, record_ts, amount_of_loss,
         CASE WHEN v_account IS NOT NULL AND NOT is_deleted THEN v_seq END AS version_seq,
         CASE
           WHEN v_account IS NULL OR is_deleted THEN 'unmatched'
           WHEN date_of_loss > policy_expiration_date THEN 'rejected'
           WHEN (date_of_loss < policy_expiration_date) IS NOT TRUE
             OR (state_of_residence = state_of_loss) IS NULL THEN 'unrouted'
           WHEN state_of_residence <> state_of_loss THEN 'fraud'
           WHEN police_report_uploaded AND NOT pictures_needed AND amount_of_loss < 1000 THEN 'stp'
           WHEN (pictures_needed AND NOT pictures_uploaded) OR NOT police_report_uploaded
             OR amount_of_loss > 1000 THEN 'hitl'
           ELSE 'untriaged' END AS outcome
  FROM looked
)
SELECT * FROM outcomes
