-- customer_seed_load: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
WITH checked AS (
  SELECT *, CASE WHEN regexp_full_match(policy_expiration_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(policy_expiration_date, '%Y-%m-%d') AS DATE) END AS parsed,
         coalesce(length(first_name) > 50, false) OR coalesce(length(last_name) > 50, false)
           OR coalesce(length(dob) > 10, false) OR coalesce(length(state_of_residence) > 50, false)
           OR coalesce(length(email) > 50, false) OR coalesce(length(drivers_license_num) > 50, false) AS too_long
  FROM customer_load),
flagged AS (
  SELECT *, policy_expiration_date IS NOT NULL AND parsed IS NULL AS bad_date FROM checked),
winners AS (
  SELECT account_id, min(load_line) AS first_line FROM flagged
  WHERE account_id IS NOT NULL AND NOT too_long AND NOT bad_date GROUP BY account_id)
SELECT load_line, f.account_id, parsed AS policy_expiration_date, reason IS NULL AS accepted, reason FROM (
  SELECT f.*, CASE WHEN f.account_id IS NULL THEN 'null_key'
                   WHEN w.first_line < f.load_line THEN 'duplicate_key'
                   WHEN too_long THEN 'too_long'
                   WHEN bad_date THEN 'bad_date' END AS reason
  FROM flagged f LEFT JOIN winners w ON f.account_id = w.account_id) f
