-- parse_expiry_text: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
SELECT text, CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(text, '%Y-%m-%d') AS DATE) END AS parsed FROM (
  SELECT new_expiry AS text FROM expiry_updates UNION SELECT policy_expiration_date FROM customer_load)
WHERE text IS NOT NULL
