-- quiet_feed_outcomes: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
WITH beats AS (
  SELECT timezone('UTC', record_ts) AS stored_at,
         timezone('UTC', max(change_ts) OVER (ORDER BY record_ts, topic_offset)) AS read_until
  FROM customer_topic WHERE op = 'H'
),
versions AS (
  SELECT CAST(ACCOUNT_ID AS INTEGER) AS account_id, STATE_OF_RESIDENCE AS state_of_residence,
         CAST(timezone('UTC', POLICY_EXPIRATION_DATE) AS DATE) AS policy_expiration_date,
         date_trunc('millisecond', timezone('UTC', change_ts)) AS updated_at,
         timezone('UTC', record_ts) AS stored_at, topic_offset, seq, op = 'D' AS is_deleted
  FROM customer_topic WHERE op <> 'H'
),
claims AS (
  SELECT row_number() OVER () AS n, claim_id, account_id, loss_type,
         CASE WHEN regexp_full_match(date_of_loss, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date_of_loss, '%Y-%m-%d') AS DATE) END AS date_of_loss,
         make_timestamp(CAST(floor(submitted_at) AS BIGINT) * 1000000) AS submitted_at,
         state_of_loss, amount_of_loss, police_report_uploaded, pictures_needed, pictures_uploaded,
         timezone('UTC', record_ts) AS record_ts
  FROM auto_fnol
),
settled AS (
  SELECT c.*, b.stored_at AS settled_at
  FROM claims c JOIN beats b ON b.stored_at >= c.record_ts AND b.read_until >= c.submitted_at
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY b.stored_at) = 1
),
looked AS (
  SELECT c.*, v.account_id AS v_account, v.state_of_residence, v.policy_expiration_date, v.seq AS v_seq, v.is_deleted
  FROM settled c LEFT JOIN versions v
    ON c.account_id = v.account_id AND v.updated_at <= c.submitted_at AND v.stored_at < c.settled_at
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY v.updated_at DESC NULLS LAST, v.seq DESC, v.topic_offset DESC) = 1
)
SELECT claim_id, account_id, submitted_at, record_ts, amount_of_loss, settled_at,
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
