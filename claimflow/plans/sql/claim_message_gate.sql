-- claim_message_gate: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN msg_value END AS v
  FROM fnol_messages),
gated AS (
  SELECT *, coalesce(schema_id IN (100001, 100002) AND v IS NOT NULL AND
         (json_type(v, '$.claim_id') IS NULL OR json_type(v, '$.claim_id') = 'VARCHAR')
         AND (json_type(v, '$.account_id') IS NULL OR (json_type(v, '$.account_id') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(v, '$.account_id') AS INTEGER) IS NOT NULL))
         AND (json_type(v, '$.loss_type') IS NULL OR json_type(v, '$.loss_type') = 'VARCHAR')
         AND (json_type(v, '$.date_of_loss') IS NULL OR json_type(v, '$.date_of_loss') = 'VARCHAR')
         AND (json_type(v, '$.submitted_at') IS NULL OR json_type(v, '$.submitted_at') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
         AND (json_type(v, '$.state_of_loss') IS NULL OR json_type(v, '$.state_of_loss') = 'VARCHAR')
         AND (json_type(v, '$.amount_of_loss') IS NULL OR (json_type(v, '$.amount_of_loss') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(v, '$.amount_of_loss') AS INTEGER) IS NOT NULL))
         AND (json_type(v, '$.police_report_uploaded') IS NULL OR json_type(v, '$.police_report_uploaded') = 'BOOLEAN')
         AND (json_type(v, '$.pictures_needed') IS NULL OR json_type(v, '$.pictures_needed') = 'BOOLEAN')
         AND (json_type(v, '$.pictures_uploaded') IS NULL OR json_type(v, '$.pictures_uploaded') = 'BOOLEAN'), false) AS ok,
         json_type(v, '$.claim_id') IS NULL OR json_type(v, '$.account_id') IS NULL OR json_type(v, '$.loss_type') IS NULL OR json_type(v, '$.date_of_loss') IS NULL OR json_type(v, '$.submitted_at') IS NULL OR json_type(v, '$.state_of_loss') IS NULL OR json_type(v, '$.amount_of_loss') IS NULL OR json_type(v, '$.police_report_uploaded') IS NULL OR json_type(v, '$.pictures_needed') IS NULL OR json_type(v, '$.pictures_uploaded') IS NULL AS any_missing
  FROM parsed)
SELECT msg_offset, ok,
       CASE WHEN ok THEN coalesce(json_extract_string(v, '$.claim_id'), CAST('---' AS VARCHAR)) END AS claim_id,
       CASE WHEN ok THEN coalesce(TRY_CAST(json_extract(v, '$.account_id') AS INTEGER), CAST(0 AS INTEGER)) END AS account_id,
       CASE WHEN ok THEN coalesce(json_extract_string(v, '$.loss_type'), CAST('OTHER' AS VARCHAR)) END AS loss_type,
       CASE WHEN ok THEN coalesce(json_extract_string(v, '$.date_of_loss'), CAST('' AS VARCHAR)) END AS date_of_loss,
       CASE WHEN ok THEN coalesce(CAST(json_extract(v, '$.submitted_at') AS DOUBLE), CAST(0.0 AS DOUBLE)) END AS submitted_at,
       CASE WHEN ok THEN coalesce(json_extract_string(v, '$.state_of_loss'), CAST('N/A' AS VARCHAR)) END AS state_of_loss,
       CASE WHEN ok THEN coalesce(TRY_CAST(json_extract(v, '$.amount_of_loss') AS INTEGER), CAST(0 AS INTEGER)) END AS amount_of_loss,
       CASE WHEN ok THEN coalesce(CAST(json_extract(v, '$.police_report_uploaded') AS BOOLEAN), CAST(false AS BOOLEAN)) END AS police_report_uploaded,
       CASE WHEN ok THEN coalesce(CAST(json_extract(v, '$.pictures_needed') AS BOOLEAN), CAST(false AS BOOLEAN)) END AS pictures_needed,
       CASE WHEN ok THEN coalesce(CAST(json_extract(v, '$.pictures_uploaded') AS BOOLEAN), CAST(false AS BOOLEAN)) END AS pictures_uploaded,
       timezone('UTC', record_ts) AS record_ts
FROM gated
