-- late_claim_messages: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
SELECT msg_offset, timezone('UTC', record_ts) AS record_ts, timezone('UTC', wm) AS watermark,
       coalesce(record_ts < wm, false) AS late
FROM (SELECT *, max(record_ts) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
      FROM fnol_messages)
