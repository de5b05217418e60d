-- claims_bucketed_write: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
WITH claims AS (
  SELECT claim_id, account_id, loss_type,
         CASE WHEN regexp_full_match(date_of_loss, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date_of_loss, '%Y-%m-%d') AS DATE) END AS date_of_loss,
         make_timestamp(CAST(floor(submitted_at) AS BIGINT) * 1000000) AS submitted_at,
         state_of_loss, amount_of_loss, police_report_uploaded, pictures_needed, pictures_uploaded,
         timezone('UTC', record_ts) AS record_ts
  FROM auto_fnol
)
SELECT * FROM claims
