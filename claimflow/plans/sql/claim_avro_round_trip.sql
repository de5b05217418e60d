-- claim_avro_round_trip: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
SELECT claim_id, account_id, loss_type, date_of_loss, submitted_at, state_of_loss, amount_of_loss,
       police_report_uploaded, pictures_needed, false AS pictures_uploaded
FROM auto_fnol
