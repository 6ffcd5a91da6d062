WITH runs AS (
    SELECT *, row_number() OVER in_turn AS turn, lag(status, 1, 'SUCCESS') OVER in_turn AS before
    FROM run_log
    WINDOW in_turn AS (PARTITION BY layer_name ORDER BY start_time, run_id)
)
SELECT failure.layer_name,
       row_number() OVER (PARTITION BY failure.layer_name ORDER BY failure.turn)::INTEGER
           AS outage_no,
       coalesce(success.turn, (SELECT count(*) + 1 FROM runs WHERE layer_name = failure.layer_name))
           - failure.turn AS failed_runs,
       failure.start_time AS started_at, failure.error_message AS first_error,
       success.end_time AS recovered_at,
       (epoch_us(success.end_time) - epoch_us(failure.start_time)) // 1000000 AS down_seconds
FROM (FROM runs WHERE status <> 'SUCCESS' AND before = 'SUCCESS') AS failure
ASOF LEFT JOIN (FROM runs WHERE status = 'SUCCESS') AS success
    ON success.layer_name = failure.layer_name AND success.turn > failure.turn
