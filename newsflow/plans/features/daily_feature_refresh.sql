WITH sent AS (
    SELECT *, make_timestamp(epoch_us(msg_time))::DATE AS msg_day FROM topic_messages
), last_run AS (
    SELECT max(msg_day) AS run_date FROM sent
)
SELECT (SELECT run_date - 1 FROM last_run) AS run_date, *
FROM (
    WITH topic_messages AS (SELECT * FROM sent WHERE msg_day < (SELECT run_date FROM last_run))
    SELECT * FROM ${last_version_features}
)
UNION ALL
SELECT (SELECT run_date FROM last_run), * FROM ${last_version_features}
